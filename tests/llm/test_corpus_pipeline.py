"""Test the corpus pipeline and its operators on empty tables and malformed text."""

import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tillhouse.llm import bpe, html_text, licenses, queries, substring_dedup
from tillhouse.runtime.workspace import materialize

CLEAN_TEXTS_SQL = """
    SELECT text FROM documents JOIN labels USING (doc_id)
    WHERE quality = 1 AND toxic = 0 AND lang = 'en' ORDER BY doc_id
"""


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents.parquet", "labels.parquet", "pages.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            f"{corpus_dir}/{name}"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.token_round_trip,
        queries.document_licenses,
        queries.archive_round_trip,
        queries.page_texts,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_operators_tolerate_invalid_utf8(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "string(X'61FF') || id || ' b c' AS text"
    )
    scanned_df = licenses.scan_licenses(
        bpe.encode(substring_dedup.remove_duplicate_substrings(docs, window=2))
    )
    pages_df = html_text.extract_text(scanned_df.withColumn("html", col("kept_text")))
    assert sorted(row.text for row in pages_df.drop("html", "kept_text").collect()) == [
        "a�0",
        "a�1",
    ]
