"""Filtering documents by plain measures and a likelihood ratio, in built-in functions only.

Two multinomials over hashed unigrams and bigrams are estimated, one from trusted documents and one
from the whole raw corpus (Xie et al., "Data Selection via Importance Resampling", 2023). A document
is rejected if, per n-gram, it is clearly less likely under the trusted one.
"""

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import (
    index_range,
    let,
    constant_array,
    expand_struct,
    split_words,
)

NUM_BUCKETS = 1 << 15

# Both multinomials are smoothed by this count plus this many mean buckets. Only an n-gram that is
# really common then gets a strong ratio, and a text is not condemned by a few copies of itself.
PSEUDO_COUNT = 10
MEAN_BUCKETS = 2

# Where all is well, the two multinomials agree and ratios scatter on both sides of zero.
MIN_LOG_RATIO = -0.25

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

# A word or a run of punctuation. Java matches listed characters much faster than named classes.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]+"


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = NUM_BUCKETS
) -> list[float]:
    """For each bucket, the log of its share among ``trusted`` texts over its share in ``docs``.

    Every n-gram of every text is counted, and only ``buckets`` sums per task are shuffled. Without
    trusted text all ratios are zero, which rejects nothing.
    """
    texts = docs.selectExpr("text", "0L AS trusted").union(
        trusted.selectExpr("text", "1L")
    )
    ngrams = array(*_hash_ngrams(col("tokens"), col("at")))
    counts = (
        texts.select("trusted", _hash_tokens(col("text")).alias("tokens"))
        .select("*", explode(index_range(F.size("tokens"))).alias("at"))
        .select("trusted", explode(ngrams).alias("ngram"))
        .groupBy(pmod("ngram", lit(buckets)).alias("bucket"))
        .agg(expr("sum(trusted) AS trusted"), expr("count(*) - sum(trusted) AS raw"))
        .collect()
    )
    trusted_total, raw_total = (
        sum(row[name] for row in counts) for name in ("trusted", "raw")
    )
    # Both are scaled to the smaller corpus; scaling one up would pass its noise off as evidence.
    size = min(trusted_total, raw_total)
    ratios = [0.0] * buckets
    prior = PSEUDO_COUNT + MEAN_BUCKETS * size / buckets
    for bucket, seen, raw in counts if size else ():
        found = seen * size / trusted_total
        expected = raw * size / raw_total
        ratios[bucket] = math.log((found + prior) / (expected + prior))
    return ratios


def apply_rules(
    docs: DataFrame, log_ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the measures of each whole ``text`` and the verdict on it, row by row.

    - ``n_words``, ``word_chars``, and ``n_symbols`` out of ``#*$%&|<>``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words in five-word windows that the text has more than once
    - ``log_ratio``: the mean of ``log_ratios`` over its n-grams; 0 if it has none
    - ``base_failed``: it is too short or too repetitive, as a null or empty text always is
    - ``kept``: it has not failed, and its ratio reaches ``min_log_ratio``
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    without_symbols = regexp_replace(text, _SYMBOL_PATTERN, "")

    def measures(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": octet_length(text) - octet_length(without_symbols),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        )

    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return (
        expand_struct(docs, let(split_words(text), measures))
        .withColumn("base_failed", expr(failed))
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def _hash_tokens(text: Column) -> Column:
    """A hash of each word and each run of punctuation."""
    return transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lambda token: F.hash(token)
    )


def _hash_ngrams(tokens: Column, at: Column) -> tuple[Column, Column]:
    """The hashes of one token, and of it together with whatever follows."""
    return get(tokens, at), F.hash(get(tokens, at), get(tokens, at + 1))


def _mean_log_ratio(text: Column, log_ratios: list[float]) -> Column:
    table = constant_array(log_ratios, digits=3)
    buckets = lit(len(log_ratios))

    def mean(tokens: Column) -> Column:
        def add(total: Column, at: Column) -> Column:
            return sum(
                (table[pmod(ngram, buckets)] for ngram in _hash_ngrams(tokens, at)),
                total,
            )

        total = aggregate(index_range(F.size(tokens)), lit(0.0), add)
        return total / greatest(2 * F.size(tokens), lit(1))

    return let(_hash_tokens(text), mean)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            neighbours = (get(ordered, at + step)["hash"] for step in (-1, 1))
            return window["hash"].isin(*neighbours)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def newly_covered(start: Column, at: Column) -> Column:
            return least(start - get(starts, at - 1), lit(REPEAT_WINDOW))

        return aggregate(transform(starts, newly_covered), lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        placed = transform(
            hashes, lambda one, at: struct(one.alias("hash"), at.alias("start"))
        )
        starts = let(sort_array(placed), repeated_starts)
        return when(_count_duplicates(hashes) > 0, let(starts, covered)).otherwise(0)

    def windows(hashes: Column) -> Column:
        def window_hash(start: Column) -> Column:
            return xxhash64(*(hashes[start + step] for step in range(REPEAT_WINDOW)))

        return transform(index_range(F.size(hashes) - REPEAT_WINDOW + 1), window_hash)

    return let(let(transform(words, lambda word: xxhash64(word)), windows), count)
