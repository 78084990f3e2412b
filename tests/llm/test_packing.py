"""Test that sequence packing includes each token once, respects limits, and keeps padding low."""

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from tillhouse.llm import bpe, queries
from tillhouse.llm.__main__ import main
from tillhouse.llm.packing import SequenceLimits, pack_vectors


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_TOKENIZER}"
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def validate_plan_and_get_lengths(plan_df, rows, tokenize):
    """Assert that the plan packs exactly these rows without gaps, and return the sequence lengths."""
    expected, sequence_lengths = [], defaultdict(int)
    for doc_id, text in rows:
        token_ids = tokenize(text)
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start, len(chunk), checksum, len(token_ids)))
    chunks = sorted(plan_df.collect(), key=lambda chunk: chunk.offset)
    assert sorted((chunk[:5] for chunk in chunks), key=repr) == sorted(
        expected, key=repr
    )
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 2048
    return list(sequence_lengths.values())


def test_complementary_items_share_a_bin():
    demands = np.array([[50, 1, 40]] * 20 + [[50, 1, 10]] * 20)
    bins, offsets = pack_vectors(demands, np.array([100, 4, 50]))
    assert sorted(bins[:20]) == sorted(bins[20:]) == list(range(20))
    assert offsets.tolist() == [0] * 20 + [50] * 20


@pytest.mark.parametrize(
    "capacity", [(1000, 64, 1000), (1000, 4, 1000), (1000, 8, 400)]
)
def test_packing_respects_capacity_with_high_bottleneck_utilization(capacity):
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 350, 2000)
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), rng.integers(0, lengths)]
    )
    bins, _ = pack_vectors(demands, np.array(capacity))
    loads = np.column_stack([np.bincount(bins, column) for column in demands.T])
    assert (loads <= capacity).all()
    assert (loads.mean(axis=0) / capacity).max() > 0.92


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="exceeds"):
        pack_vectors(np.array([[9, 1, 0]]), np.array([8, 1, 8]))


def test_cli_packs_sample_conversations(spark, sample_dir, tmp_path):
    main(
        [
            "conversation_sequences",
            "--data",
            sample_dir,
            "--to",
            f"{tmp_path}/sequences",
        ]
    )
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    loads = np.array(
        [(sum(row.segment_lengths), sum(row.loss_mask)) for row in sequences]
    )
    assert (loads <= (2048, 1536)).all() and (
        loads.mean(axis=0) / (2048, 1536)
    ).max() > 0.9
