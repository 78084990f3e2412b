"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A window of words is *cleared* once it is known to be unique. All other windows are removed.

1. Recompression assigns each window landmarks: high-level symbols shared by all of its copies.
   There are a tenth as many landmarks as words. Any window with a unique landmark is cleared.
2. The remaining candidate windows are verified by counting 128-bit hashes of their full content.

Both aggregations only look for keys that occur once. A passage found in a third of all documents
therefore costs one row per task, and its copies are never joined to each other.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, flatten, inline

from tillhouse.llm.expressions import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    filter_singleton_keys,
    expand_struct,
)
from tillhouse.llm.recompression import find_anchors
from tillhouse.llm.tasks import to_list_array, to_struct_array, make_block_udf
from tillhouse.llm.words import Words, build_coverage_mask, hash_windows
from tillhouse.runtime.workspace import materialize, working_tables

WINDOW_WORDS = 35

# Longer landmarks are fewer and less often shared by chance, but leave more windows without one.
WINDOW_TO_LANDMARK = 6

# A range of windows is packed into one integer: (start word index << _RANGE_SHIFT) | window count.
_RANGE_SHIFT = 31

_FINGERPRINT_SCHEMA = "array<struct<name long, check long, windows long>>"
_RESULT_SCHEMA = """
    n_words long, n_removed long, removed_spans array<struct<first_word long, n_words long>>,
    kept_text string
"""


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a duplicated sequence of ``window`` consecutive words.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``, which preserves spacing.
    All occurrences are removed, including repeats within one text. Repeated rows count as
    duplicates regardless of ``doc_id``. Null, empty and shorter-than-window texts are unchanged.
    """
    if window < 1:
        raise ValueError(f"The window must hold a word: {window}")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)

    def apply_udf(func, result_type: str, *columns: str) -> Column:
        return make_block_udf(
            spark, functools.partial(func, window=window), result_type
        )(*columns)

    with working_tables(spark) as store:
        unique_by_landmark = store(
            _cleared(
                texts,
                apply_udf(_compute_landmark_fingerprints, _FINGERPRINT_SCHEMA, "text"),
                "name",
            )
        )
        candidate_fingerprints = apply_udf(
            _compute_window_fingerprints, _FINGERPRINT_SCHEMA, "text", "_cleared"
        )
        unique_by_content = _cleared(
            join_on_row_key(texts, unique_by_landmark),
            candidate_fingerprints,
            "name",
            "check",
        )
        cleared = materialize(
            unique_by_landmark.unionByName(unique_by_content)
            .groupBy(*ROW_KEY)
            .agg(flatten(collect_list("_cleared")).alias("removed_spans"))
        )
    return expand_struct(
        join_on_row_key(docs, cleared),
        apply_udf(_remove_duplicate_spans, _RESULT_SCHEMA, "text", "removed_spans"),
    )


def _cleared(texts: DataFrame, fingerprints: Column, *keys: str) -> DataFrame:
    """Collect, per row, the window ranges whose fingerprint occurs only once in the corpus."""
    exploded = texts.select(*ROW_KEY, inline(fingerprints)).select(
        *keys, *ROW_KEY, "windows"
    )
    return (
        filter_singleton_keys(exploded, *keys)
        # A task has few rows per document, so map-side aggregation would only enlarge the shuffle.
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_list("windows").alias("_cleared"))
    )


def _compute_landmark_fingerprints(texts: pa.Array, window: int) -> pa.ListArray:
    # All texts in a block can be parsed as one sequence, because a landmark never depends on words
    # outside its windows.
    words = Words.of(texts)
    landmarks = find_anchors(words.hashes(), window, round(window / WINDOW_TO_LANDMARK))
    landmarks = landmarks.take(np.argsort(landmarks.first))
    text_indices = np.searchsorted(words.bounds, landmarks.first, side="right") - 1
    starts = np.maximum(landmarks.last - window + 1, words.bounds[text_indices])
    counts = (
        np.minimum(landmarks.first, words.bounds[text_indices + 1] - window)
        - starts
        + 1
    )
    hashes = landmarks.name[counts > 0]
    return _pack_fingerprints(
        words, hashes, np.zeros_like(hashes), starts[counts > 0], counts[counts > 0]
    )


def _compute_window_fingerprints(
    texts: pa.Array, cleared: pa.ListArray, window: int
) -> pa.ListArray:
    words = Words.of(texts)
    starts = _get_candidate_window_starts(words, cleared, window)
    covered_indices = np.flatnonzero(
        build_coverage_mask(starts, starts + window, len(words))
    )
    hashes = words.hashes(covered_indices)
    hash_offsets = np.searchsorted(covered_indices, starts)
    primary_hashes, check_hashes = (
        hash_windows(hashes, window, seed)[hash_offsets] for seed in (1, 2)
    )
    return _pack_fingerprints(
        words, primary_hashes, check_hashes, starts, np.ones_like(starts)
    )


def _pack_fingerprints(
    words: Words,
    primary_hashes: np.ndarray,
    check_hashes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> pa.ListArray:
    """Group fingerprints by text, each covering ``counts`` windows from word index ``starts``."""
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    packed_ranges = (starts - words.bounds[text_indices]) << _RANGE_SHIFT | counts
    fingerprints = to_struct_array(
        name=primary_hashes.view(np.int64),
        check=check_hashes.view(np.int64),
        windows=packed_ranges,
    )
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(words.bounds))), fingerprints
    )


def _get_candidate_window_starts(
    words: Words, cleared: pa.ListArray, window: int
) -> np.ndarray:
    """Return the start word index of every window not known to be unique."""
    cleared_starts, counts = np.divmod(cleared.flatten().to_numpy(), 1 << _RANGE_SHIFT)
    cleared_starts += np.repeat(
        words.bounds[:-1], cleared.value_lengths().fill_null(0).to_numpy()
    )
    tail_starts = np.maximum(words.bounds[1:] - window + 1, words.bounds[:-1])
    starts = np.append(cleared_starts, tail_starts)
    ends = np.append(cleared_starts + counts, words.bounds[1:])
    return np.flatnonzero(~build_coverage_mask(starts, ends, len(words)))


def _remove_duplicate_spans(
    texts: pa.Array, cleared: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words.of(texts)
    duplicate_starts = _get_candidate_window_starts(words, cleared, window)
    is_removed = build_coverage_mask(
        duplicate_starts, duplicate_starts + window, len(words)
    )
    n_removed = np.diff(np.append(0, np.cumsum(is_removed))[words.bounds])
    spans = [[] for _ in range(len(texts))]
    rewritten = []
    for row in np.flatnonzero(n_removed):
        word_slice = slice(*words.bounds[row : row + 2])
        edges = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        spans[row] = [
            (start, end - start) for start, end in edges.reshape(-1, 2).tolist()
        ]
        text_start = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        offsets = [
            text_start,
            *np.append(words.starts[word_slice], text_end)[edges],
            text_end,
        ]
        rewritten.append(
            b"".join(
                words.data[a:b] for a, b in zip(offsets[::2], offsets[1::2])
            ).rstrip()
        )
    span_type = pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
    all_texts = pa.concat_arrays(
        [texts.cast(pa.binary()), pa.array(rewritten, pa.binary())]
    )
    output_indices = np.where(
        n_removed, len(texts) + np.cumsum(n_removed > 0) - 1, np.arange(len(texts))
    )
    return to_struct_array(
        n_words=words.counts(),
        n_removed=n_removed,
        removed_spans=pa.array(spans, pa.list_(span_type)),
        kept_text=all_texts.take(output_indices).view(pa.string()),
    )
