"""Score document quality with an ordinal regression model trained on ratings.

Rated documents are hash-partitioned into shards, one task fits a model per shard, and the
parameters are averaged (Zhang, Duchi and Wainwright, 2013). Scoring is one pass with no shuffle.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillhouse.llm.expressions import expand_struct
from tillhouse.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from tillhouse.llm.ratings import get_rated_texts
from tillhouse.llm.tasks import to_list_array, to_struct_array, make_block_udf
from tillhouse.llm.words import NOT_ALPHANUMERIC, Words, mix64

EXAMPLES_PER_SHARD = 8_000
FEATURE_BITS = 30
STEM_BYTES = 6

# A feature's value saturates at 1 when it occurs at least once per this many words.
SATURATION_WORDS = 150

_DIVERSITY_BUCKETS = 10
_NOT_PUNCTUATION = bytes(
    code for code in range(256) if chr(code) not in string.punctuation
)


def fit_classifier(
    docs: DataFrame, ratings: DataFrame, examples_per_shard: int = EXAMPLES_PER_SHARD
) -> OrdinalModel | None:
    """Fit a model on all ``ratings`` (``doc_id`` and integer ``grade``, where higher is better).

    Ratings with a null grade or no matching document are ignored. Duplicate ids use the lowest
    grade and a single text. Returns None if no training examples remain.
    """
    labels = (
        ratings.dropna(subset=["grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    grade_counts = dict(matched_labels.groupBy("grade").count().collect())
    if not grade_counts:
        return None
    grades = np.array(sorted(grade_counts))
    num_examples = sum(grade_counts.values())
    num_shards = math.ceil(num_examples / examples_per_shard)
    features_udf = make_block_udf(
        docs.sparkSession,
        _build_feature_arrays,
        "features array<int>, values array<float>",
    )

    def fit_shard(examples: pa.Table) -> pa.Table:
        model = _fit_shard(examples.sort_by("shuffled"), grades)
        # Feature ids are non-negative, so thresholds can use negative keys without colliding.
        keys = np.append(np.arange(-len(model.thresholds), 0), model.features)
        values = np.append(model.thresholds, model.weights) * (
            examples.num_rows / num_examples
        )
        return pa.table({"key": keys.astype(np.int32), "value": values})

    parameters = (
        get_rated_texts(docs, labels)
        .select(
            xxhash64("doc_id").alias("shuffled"),
            "grade",
            features_udf("text").alias("example"),
        )
        .withColumn("shard", pmod("shuffled", lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard", "shuffled", "grade")
        .agg(F.max("example").alias("example"))
        .select("shard", "shuffled", "grade", "example.*")
        .groupBy("shard")
        .applyInArrow(fit_shard, "key int, value double")
        .groupBy("key")
        .agg(F.sum("value").alias("value"))
    )
    keys, values = (
        column.to_numpy() for column in parameters.toArrow().sort_by("key").columns
    )
    return OrdinalModel(grades, values[keys < 0], keys[keys >= 0], values[keys >= 0])


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``.

    A document is kept if that probability is at least ``min_probability``. Null or blank text is
    always rejected. If ``model`` is None, both scores are null and all other documents are kept.
    """

    def score_block(texts: pa.Array) -> pa.StructArray:
        probabilities = model.probabilities(extract_hashed_features(texts))
        return to_struct_array(
            expected_grade=probabilities @ model.grades,
            tail_probability=np.minimum(
                probabilities @ (model.grades >= min_grade), 1.0
            ),
        )

    score_schema = "struct<expected_grade double, tail_probability double>"
    if model is None:
        graded = expand_struct(docs, lit(None).cast(score_schema))
    else:
        graded = expand_struct(
            docs, make_block_udf(docs.sparkSession, score_block, score_schema)("text")
        )
    meets_threshold = coalesce(col("tail_probability") >= min_probability, lit(True))
    return graded.withColumn(
        "kept", meets_threshold & coalesce("text", lit("")).rlike(r"\S")
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word, stem, punctuation and lexical diversity features from each full text."""
    words = Words.of(texts, NOT_ALPHANUMERIC, lower=True)
    punctuation = Words.of(texts, _NOT_PUNCTUATION)
    text_indices = words.owners()
    lengths = np.maximum(words.counts(), 1)
    is_long = words.ends - words.starts > STEM_BYTES
    word_keys = _keys(text_indices, words.hashes())
    stem_keys = _keys(
        text_indices[is_long], ~words.cut_to(STEM_BYTES).hashes()[is_long]
    )
    punctuation_keys = _keys(punctuation.owners(), punctuation.hashes())

    # Vocabulary grows as a power of length (Heaps' law), so the exponent is length-independent.
    word_keys.sort()
    distinct_keys = word_keys[np.diff(word_keys, prepend=-1) != 0]
    vocab_sizes = np.bincount(distinct_keys >> FEATURE_BITS, minlength=len(texts))
    buckets = (
        _DIVERSITY_BUCKETS * (1 - np.log1p(vocab_sizes) / np.log1p(lengths))
    ).astype(np.uint64)
    diversity_keys = _keys(np.arange(len(texts)), mix64(~buckets))
    saturated_diversity_keys = np.repeat(
        diversity_keys, 1 + lengths // SATURATION_WORDS
    )

    all_keys = np.concatenate(
        [word_keys, stem_keys, punctuation_keys, saturated_diversity_keys]
    )
    keys, counts = np.unique(all_keys, return_counts=True)
    rows, features = np.divmod(keys, 1 << FEATURE_BITS)
    values = np.minimum(counts * SATURATION_WORDS / lengths[rows], 1).astype(np.float32)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(offsets, features.astype(np.int32), values)


def _fit_shard(examples: pa.Table, grades: np.ndarray) -> OrdinalModel:
    arrays = examples["features"].combine_chunks(), examples["values"].combine_chunks()
    rows = SparseRows(
        arrays[0].offsets.to_numpy(), *(arr.flatten().to_numpy() for arr in arrays)
    )
    return fit_ordinal(rows, examples["grade"].to_numpy(), grades)


def _keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each row index and feature hash into an integer key that sorts by row, then feature."""
    return rows << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )


def _build_feature_arrays(texts: pa.Array) -> pa.StructArray:
    offsets, features, values = extract_hashed_features(texts)
    return to_struct_array(
        features=to_list_array(offsets, features), values=to_list_array(offsets, values)
    )
