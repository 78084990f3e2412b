"""Queries that run each operator on a corpus directory, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from tillhouse.llm import bpe, packing, warc
from tillhouse.llm.corpus import read_ratings, read_texts
from tillhouse.llm.expressions import split_words
from tillhouse.llm.fingerprints import fingerprint_documents
from tillhouse.llm.html_text import extract_text
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_duplicates import similarity_groups
from tillhouse.llm.quality_classifier import fit_classifier, grade_documents
from tillhouse.llm.quality_rules import apply_rules, fit_log_ratios
from tillhouse.llm.ratings import CLEAN, get_rated_texts
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.runtime.workspace import make_scratch_folder

# License names whose match counts and positions are reported separately.
BASE_LICENSE_NAMES = ("MIT License", "Apache License", "General Public License")

INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    groups = similarity_groups(read_texts(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint per document for estimating pairwise similarity."""
    return fingerprint_documents(read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the rest."""
    digest = sha2(array_join(split_words(col("kept_text")), " "), 256)
    deduplicated = remove_duplicate_substrings(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return with_rule_results(read_texts(spark, data_dir), data_dir).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def with_rule_results(docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply the quality rules to ``docs``, trusting documents labeled clean in ``data_dir``."""
    spark = docs.sparkSession
    clean_ratings = read_ratings(spark, data_dir).where(col("grade") == CLEAN)
    trusted_docs = get_rated_texts(read_texts(spark, data_dir), clean_ratings)
    return apply_rules(docs, fit_log_ratios(docs, trusted_docs))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 toxic, 1 junk, 2 clean) and P(clean)."""
    graded = with_grades(read_texts(spark, data_dir), data_dir)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def with_grades(docs: DataFrame, data_dir: str) -> DataFrame:
    """Grade ``docs`` with a model fit on the labels in ``data_dir``; flag clean ones as kept."""
    spark = docs.sparkSession
    model = fit_classifier(read_texts(spark, data_dir), read_ratings(spark, data_dir))
    return grade_documents(docs, model, min_grade=CLEAN)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ids_as_text = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(read_texts(spark, data_dir), tokenizer_file).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base license match positions, license labels and highest score."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    all_matches = col("license_matches")
    base_matches = F.filter(
        all_matches, lambda match: match["template"].isin(*BASE_LICENSE_NAMES)
    )
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read_texts(spark, data_dir), tokenizer_file)


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document piece's position in a 2,048-token sequence and its token checksum."""
    pieces = packing.split_examples(
        packing.build_document_examples(docs, tokenizer_file)
    )
    summaries = pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return packing.assign_sequences(summaries).selectExpr(
        "doc_id",
        "bigint(start) AS start",
        "bigint(length) AS length",
        "ids_crc32",
        "bigint(example_tokens) AS doc_tokens",
        "sequence_id",
        "offset",
    )


def conversation_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limits: packing.SequenceLimits = INSTRUCTION_LIMITS,
) -> DataFrame:
    """Pack all conversations into padded training sequences, with loss only on assistant turns."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    pieces = packing.split_examples(
        packing.build_conversation_examples(turns, tokenizer_file), limits
    )
    return packing.assemble_sequences(packing.assign_sequences(pieces, limits), limits)


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the verified contents."""
    output_dir = archive_dir or make_scratch_folder(spark)
    warc.write_warc(read_texts(spark, data_dir, "pages"), output_dir)
    return warc.extract_archived_pages(warc.read_warc(spark, output_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title and visible text."""
    pages = read_texts(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "title", "text")
