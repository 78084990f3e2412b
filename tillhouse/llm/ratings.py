"""Convert manual labels to grades and join ratings to document text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when, xxhash64

# Toxic is the lowest grade, so extreme toxicity cannot push a text past it into another grade.
TOXIC, JUNK, CLEAN = 0, 1, 2

# Broadcast ratings up to this row count to avoid shuffling document text.
MAX_BROADCAST_RATINGS = 1_000_000


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to a ``grade`` per ``doc_id``; null if undetermined."""
    is_high_quality = col("quality") == 1
    is_toxic = col("toxic") == 1
    grade = when(is_toxic, TOXIC).when(~is_high_quality, JUNK)
    return labels.select(
        "doc_id", grade.when(is_high_quality & ~is_toxic, CLEAN).alias("grade")
    )


def sample_rated_texts(
    docs: DataFrame, ratings: DataFrame, sample_size: int
) -> DataFrame:
    """Return the ``text`` and rating of up to ``sample_size`` documents, sampled by id hash.

    ``ratings`` must have one row per ``doc_id``. The sample is broadcast to avoid shuffling text.
    """
    matched_ratings = ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_ratings = matched_ratings.orderBy(xxhash64("doc_id")).limit(sample_size)
    return docs.select("doc_id", "text").join(broadcast(sampled_ratings), "doc_id")


def get_rated_texts(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join document ``text`` to ``ratings``, which must have one row per ``doc_id``."""
    can_broadcast = ratings.count() <= MAX_BROADCAST_RATINGS
    texts = docs.select("doc_id", "text")
    return texts.join(broadcast(ratings) if can_broadcast else ratings, "doc_id")
