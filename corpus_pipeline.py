"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory,
whose labelled documents are used to fit the two quality stages. All stages except the last
preserve their input columns. The first stage drops null and empty texts, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillhouse.functions.columns import quoted
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_texts
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.runtime.workspace import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to the trusted documents."""
    return _unpack_extra_columns(
        queries.with_rule_results(_pack_extra_columns(docs), sf_dir).where("kept"),
        like=docs,
    )


def filter_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words, or are more likely junk or toxic than clean."""
    return _unpack_extra_columns(
        queries.with_grades(_pack_extra_columns(docs), sf_dir).where("kept"), like=docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings and drop documents that become empty as a result."""
    deduped_df = remove_duplicate_substrings(_pack_extra_columns(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    unpacked_df = _unpack_extra_columns(
        deduped_df.withColumn("text", col("kept_text")), like=docs
    )
    recounted_df = unpacked_df.withColumn("n_chars", length("text").cast("long"))
    return recounted_df if "n_chars" in docs.columns else unpacked_df


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a sequence and an offset."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_grade),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operators cannot overwrite them."""
    extra_columns = (quoted(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*extra_columns).alias("box"))


def _unpack_extra_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select("text", "box.*").select(*map(quoted, like.columns))
