"""Weighted MinHash fingerprints using improved consistent weighted sampling (ICWS; Ioffe, 2010).

Implemented with Spark built-in functions only. Each sample selects a term and a point within its
weight, using random values seeded by the term and independent of the document. The collision
probability for two documents equals their weighted Jaccard similarity: the sum of the per-term
minimum weights divided by the sum of the per-term maximum weights.
"""

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    expr,
    format_string,
    get,
    inline_outer,
    lit,
    ln,
    lower,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.llm.expressions import (
    index_range,
    let,
    constant_array,
    expand_struct,
    split_words,
)

# The standard error of a similarity estimate is at most 0.5 / sqrt(NUM_SAMPLES).
NUM_SAMPLES = 64

_SAMPLE_DIGITS = 8

# Size of the Gamma quantile lookup table, which saves three logarithms per sample.
_NUM_QUANTILES = 1 << 14


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of each full ``text``, from its lowercase word counts.

    Identical texts get the same fingerprint, as do all texts that are null or have no words. Rows
    are deduplicated on keys and text. Only the aggregated samples are shuffled.
    """
    words = split_words(lower("text"))
    terms = sort_array(transform(words, lambda word: xxhash64(word)))
    term_counts = docs.select(
        *keys,
        xxhash64("text").alias("_text_hash"),
        let(terms, _counted).alias("_counted"),
    )
    weighted_terms = term_counts.select(*keys, "_text_hash", inline_outer("_counted"))
    return fingerprint_terms(weighted_terms, [*keys, "_text_hash"], num_samples).drop(
        "_text_hash"
    )


def fingerprint_terms(
    terms: DataFrame, keys: Sequence[str], num_samples: int = NUM_SAMPLES
) -> DataFrame:
    """Compute a hex ``fingerprint`` per key from rows with a distinct ``term`` and its ``weight``.

    Weights may be any real number. Terms with a null or non-positive weight are ignored.
    """
    hashed_terms = terms.select(
        *keys, xxhash64("term").alias("_term"), ln("weight").alias("_level")
    )
    lookup_tables = struct(
        constant_array(_gamma_quantiles(), digits=5).alias("_gamma"),
        constant_array(map(math.log, _gamma_quantiles()), digits=5).alias("_log_gamma"),
    )
    min_ranks = array(*(F.min(expr(_log_rank_sql(i))) for i in range(num_samples)))
    # The rank is determined by the selected term and point, so it can be hashed in their place.
    hex_samples = transform(min_ranks, lambda rank: format_string("%08x", F.hash(rank)))
    fingerprint = array_join(hex_samples, "").alias("fingerprint")
    return expand_struct(hashed_terms, lookup_tables).groupBy(*keys).agg(fingerprint)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    # Cast to binary for random access; Spark scans a string from the start for each substring.
    left, right = as_column(left).cast("binary"), as_column(right).cast("binary")

    def sample_matches(sample_index: Column) -> Column:
        substr_args = sample_index * _SAMPLE_DIGITS + 1, lit(_SAMPLE_DIGITS)
        return (left.substr(*substr_args) == right.substr(*substr_args)).cast("int")

    num_samples = (F.length(left) / _SAMPLE_DIGITS).cast("int")
    num_matches = aggregate(
        index_range(num_samples), lit(0), lambda acc, i: acc + sample_matches(i)
    )
    return try_divide(num_matches, num_samples)


def _counted(terms: Column) -> Column:
    """Run-length encode a sorted array into ``term`` and ``weight`` (count) structs."""
    run_ends = F.filter(
        index_range(size(terms)), lambda i: ~terms[i].eqNullSafe(get(terms, i + 1))
    )

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
            return struct(terms[end].alias("term"), length.alias("weight"))

        return transform(run_ends, encode_run)

    return let(run_ends, encode_runs)


def _log_rank_sql(sample_index: int) -> str:
    """Build the SQL for a term's log rank in one sample. The term with the minimum is selected.

    Separate bit ranges of one hash supply the Gamma(2, 1) ``step`` and scale, and the uniform
    ``shift``.
    """
    term_hash = f"xxhash64(_term, {sample_index}L)"
    step = f"get(_gamma, int({term_hash} & {_NUM_QUANTILES - 1}))"
    log_scale = f"get(_log_gamma, int({term_hash} >> 16 & {_NUM_QUANTILES - 1}))"
    shift = f"({term_hash} >>> 32) * {2.0**-32!r}D"
    return f"{log_scale} - {step} * (floor(_level / {step} + {shift}) - {shift} + 1)"


@functools.cache
def _gamma_quantiles() -> list[float]:
    """Compute Gamma(2, 1) quantiles at evenly spaced probabilities.

    Inverts the survival function (1 + x) / exp(x) using Newton's method.
    """

    def inverse_survival(tail_probability: float) -> float:
        x = 20.0
        for _ in range(16):
            x -= (x - math.log1p(x) + math.log(tail_probability)) * (1 + x) / x
        return x

    return [inverse_survival((i + 0.5) / _NUM_QUANTILES) for i in range(_NUM_QUANTILES)]
