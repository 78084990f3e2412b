"""Pack examples into training sequences under multiple capacity constraints.

Each sequence has a limit on total tokens, on segments (which add attention overhead) and on loss
tokens (which need memory for logits). This is a vector bin packing problem, solved with the
dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

Examples have a binary ``tokens`` column of little-endian 32-bit ids, the layout that data loaders
memory-map, and an optional boolean ``loss_mask``. The pipeline is :func:`split_examples`,
:func:`assign_sequences`, then :func:`assemble_sequences`.
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import bpe
from tillhouse.llm.tasks import distribute_library
from tillhouse.runtime.workspace import materialize

# Target shard size. A shard yields thousands of sequences, and only the last is left underfilled.
PIECES_PER_SHARD = 8192

ID_BYTES = 4

_SEQUENCE_IDS_PER_SHARD = 1 << 24
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"All limits must be positive: {self}")


def build_document_examples(
    docs: DataFrame, tokenizer_file: str | None = None, eos_id: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``tokens`` ending in ``eos_id``. Null text yields only ``eos_id``."""
    encoded = bpe.encode_packed(docs.select("doc_id", "text"), tokenizer_file)
    return encoded.select(
        "doc_id", concat("tokens", _pack_token_id(eos_id)).alias("tokens")
    )


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
    trained_role: str = "assistant",
    max_turns: int = 256,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn ends with ``eos_id``, and only ``trained_role`` turns contribute to the loss. Null
    turn numbers sort first, and duplicate rows are dropped. Long conversations are split into one
    example per ``part``, each spanning ``max_turns`` turn numbers.
    """
    distinct_turns = turns.select("conv_id", "turn", "role", "text").distinct()
    mask = array_repeat(col("role").eqNullSafe(trained_role), _token_count())
    return (
        bpe.encode_packed(distinct_turns, tokenizer_file)
        .withColumn("tokens", concat("tokens", _pack_token_id(eos_id)))
        .withColumn("loss_mask", mask)
        .groupBy("conv_id", floor(zeroifnull("turn") / max_turns).alias("part"))
        .agg(
            sort_array(collect_list(struct("turn", "tokens", "loss_mask"))).alias(
                "turns"
            )
        )
        .withColumns(
            {
                "tokens": _concat_binary("turns.tokens"),
                "loss_mask": flatten("turns.loss_mask"),
            }
        )
        .drop("turns")
    )


def split_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split examples into one row per piece, slicing ``tokens`` and ``loss_mask`` to fit.

    Examples that fit in one sequence are not split, and empty examples are dropped. Adds
    ``start``, ``length``, ``loss_tokens`` and ``example_tokens``. If the mask is missing or null,
    all tokens contribute to the loss.
    """
    num_tokens = _token_count()
    start = col("start")
    length = col("length")
    slices = {"tokens": col("tokens").substr(start * ID_BYTES + 1, length * ID_BYTES)}
    loss_tokens = num_tokens
    if "loss_mask" in examples.columns:
        default_mask = array_repeat(lit(True), num_tokens)
        examples = examples.withColumn("loss_mask", coalesce("loss_mask", default_mask))
        slices["loss_mask"] = F.slice("loss_mask", start + 1, length)
        loss_tokens = size(array_remove("loss_mask", False))
    capped_step = min(limits.tokens, limits.loss_tokens)
    step = when(loss_tokens <= limits.loss_tokens, limits.tokens).otherwise(capped_step)
    return (
        examples.withColumns({"example_tokens": num_tokens, "length": step})
        .withColumn(
            "start",
            explode(when(num_tokens > 0, sequence(lit(0), num_tokens - 1, length))),
        )
        .withColumns(slices)
        .withColumns({"length": num_tokens, "loss_tokens": loss_tokens})
    )


def assign_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` and ``loss_tokens``.

    Every row, including duplicates, is assigned exactly once. Rows are hash-partitioned on a
    generated row id into shards of bounded size, which avoids key skew. The row ids are
    materialized so that a retried task packs the same shard deterministically.
    """
    spark = pieces.sparkSession
    distribute_library(spark)
    piece = struct("*").alias("piece")
    numbered = materialize(
        pieces.drop(*_PLACEMENT_COLUMNS).select(
            piece, monotonically_increasing_id().alias("number")
        )
    )
    num_shards = max(math.ceil(numbered.count() / PIECES_PER_SHARD), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_pieces = shard.sort_by("number")["piece"].combine_chunks()
        lengths = sorted_pieces.field("length").to_numpy()
        loss_tokens = sorted_pieces.field("loss_tokens").to_numpy()
        demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
        bins, offsets = pack_vectors(demands, np.array(astuple(limits)))
        base_id = shard["shard"][0].as_py() * _SEQUENCE_IDS_PER_SHARD
        return pa.table(
            [sorted_pieces, base_id + bins, offsets], ["piece", *_PLACEMENT_COLUMNS]
        )

    schema = numbered.select(
        "piece", *(col("number").alias(name) for name in _PLACEMENT_COLUMNS)
    ).schema
    return (
        numbered.withColumn("shard", pmod(xxhash64("number"), lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("piece.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``tokens``, ``loss_mask`` and ``segment_lengths``."""
    if "loss_mask" not in pieces.columns:
        pieces = pieces.withColumn("loss_mask", array_repeat(lit(True), _token_count()))
    tokens = rpad(
        _concat_binary("pieces.tokens"),
        limits.tokens * ID_BYTES,
        _pack_token_id(pad_id),
    )
    mask = flatten("pieces.loss_mask")
    padding = array_repeat(lit(False), limits.tokens - size(mask))
    piece = struct("offset", "length", "tokens", "loss_mask")
    return (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            tokens.alias("tokens"),
            concat(mask, padding).alias("loss_mask"),
            col("pieces.length").alias("segment_lengths"),
        )
    )


def pack_vectors(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and first-dimension offset for each row of ``demands``.

    Bins are filled one at a time by greedily choosing, among the items that fit, the one whose
    demand has the largest dot product with the remaining capacity. Dimensions are weighted by
    overall scarcity. Items with identical demands are scored once and assigned in input order.
    """
    if (demands > capacity).any():
        raise ValueError(
            f"A piece exceeds the limits {capacity.tolist()}; cut it to them first"
        )
    unique_demands, inverse, pending = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    sorted_items = np.argsort(inverse.ravel(), kind="stable")
    group_ends = np.cumsum(pending)
    scarcity = demands.mean(axis=0) / capacity
    weighted = unique_demands * scarcity / capacity**2
    required = np.ascontiguousarray(unique_demands.T, np.int64)

    bins, offsets = np.empty((2, len(demands)), np.int64)
    current_bin, remaining = 0, capacity
    for _ in range(len(demands)):
        fits = (required <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining = capacity
            fits = pending > 0
        best = np.where(fits, weighted @ remaining, -1).argmax()
        item = sorted_items[group_ends[best] - pending[best]]
        bins[item], offsets[item] = current_bin, capacity[0] - remaining[0]
        remaining = remaining - unique_demands[best]
        pending[best] -= 1
        if not pending[best]:
            required[0, best] = capacity[0] + 1
    return bins, offsets


def _pack_token_id(token_id: int) -> Column:
    return lit(token_id.to_bytes(ID_BYTES, "little"))


def _token_count() -> Column:
    return (F.length("tokens") / ID_BYTES).cast("int")


def _concat_binary(array_col: str) -> Column:
    return aggregate(array_col, lit(b""), lambda acc, part: concat(acc, part))
