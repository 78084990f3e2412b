"""Test the recompression anchors used for substring deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tillhouse.llm import queries
from tillhouse.llm.equivalent_sql import REPEATED_PASSAGES_SQL
from tillhouse.llm.recompression import find_anchors
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.words import build_coverage_mask, mix64

SYMBOLS = st.lists(st.integers(1, 6), max_size=60)


def find_anchors_in_passage(prefix, passage, suffix):
    anchors = find_anchors(mix64(np.array(prefix + passage + suffix, np.uint64)), 35, 3)
    start = len(prefix)
    end = len(prefix) + len(passage)
    passage_anchors = anchors.take((anchors.first >= start) & (anchors.last < end))
    return sorted(
        zip(
            passage_anchors.first - start,
            passage_anchors.last - start,
            passage_anchors.name,
            strict=True,
        )
    )


@given(SYMBOLS, SYMBOLS, SYMBOLS)
def test_passage_anchors_are_context_independent(prefix, passage, suffix):
    assert find_anchors_in_passage(prefix, passage, suffix) == find_anchors_in_passage(
        [], passage, []
    )


def test_anchors_are_sparse_and_cover_nearly_all_windows():
    n_symbols = 50_000
    anchors = find_anchors(mix64(np.arange(1, n_symbols + 1, dtype=np.uint64)), 35, 6)
    assert len(anchors.name) < n_symbols / 8
    assert (
        build_coverage_mask(
            np.maximum(anchors.last - 34, 0), anchors.first + 1, n_symbols
        ).mean()
        > 0.97
    )
