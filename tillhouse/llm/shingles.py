"""Extract the distinct word n-grams (shingles) of a text as sorted 64-bit hashes."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillhouse.llm.tasks import to_list_array, make_block_udf
from tillhouse.llm.words import Words, distinct_per_text, hash_windows


def extract_shingles(spark: SparkSession, text_col: str, width: int) -> Column:
    """Return the distinct hashes of ``width``-word shingles, lowercasing ASCII letters only.

    A shorter text yields a single shingle of all its words. Null or blank text yields none.
    """
    return make_block_udf(
        spark, functools.partial(_build_shingle_sets, width=width), "array<long>"
    )(text_col)


def _build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    words = Words.of(texts, lower=True)
    text_indices = words.owners()
    word_counts = words.counts()
    # Zero-pad each text so that one shorter than the shingle width still fills a window.
    positions = np.arange(len(words)) + (width - 1) * text_indices
    padded = np.zeros(len(words) + (width - 1) * len(texts), np.uint64)
    padded[positions] = words.hashes()
    shingle_counts = np.where(
        word_counts < width, word_counts > 0, word_counts - width + 1
    )
    is_shingle_start = (
        np.arange(len(words)) < (words.bounds[:-1] + shingle_counts)[text_indices]
    )
    shingles = hash_windows(padded, width)[positions[is_shingle_start]].view(np.int64)
    distinct_shingles, offsets = distinct_per_text(
        shingles, np.append(0, np.cumsum(shingle_counts))
    )
    return to_list_array(offsets, distinct_shingles)
