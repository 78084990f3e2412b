"""Recompression: iteratively replace runs and pairs of symbols with new symbols (Jeż, 2016).

A run round replaces each maximal run of one symbol with a new symbol. A pair round partitions the
symbols into left and right sets and replaces each adjacent left-right pair. A symbol's name and
side are derived from content hashes, so they are consistent across tasks with no shared dictionary.

Each decision depends only on adjacent symbols. Identical passages therefore get the same parse
except near their boundaries, and each symbol has a known dependency span of words.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.words import combine_hashes, mix64

# Keep run rounds infrequent: each widens dependency spans on both sides, and runs are rare.
PAIR_ROUNDS_PER_RUN_ROUND = 8

_RUN_SEED, _PAIR_SEED = 1, 2


class Symbols(NamedTuple):
    """Symbols covering ``length`` words, with dependency spans from ``first`` to ``last``. Every
    occurrence of a span's words produces the same symbol at the same relative position.
    """

    name: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indexer: np.ndarray) -> "Symbols":
        """Select symbols by index array or boolean mask."""
        return Symbols(*(field[indexer] for field in self))

    def fit(self, window: int, num_words: int) -> np.ndarray:
        """Return whether each dependency span is in bounds and at most ``window`` words long."""
        return (
            (self.last - self.first < window)
            & (self.first >= 0)
            & (self.last < num_words)
        )


def find_anchors(word_hashes: np.ndarray, window: int, min_length: int) -> Symbols:
    """Find symbols that first reach ``min_length`` words and depend on at most ``window`` words."""
    num_words = len(word_hashes)
    positions = np.arange(num_words, dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones(num_words, np.int32), positions, positions)
    batches = [symbols.take(symbols.length >= min_length)]
    for multiplier in _iter_rounds():
        is_short = symbols.length < min_length
        if not (is_short & symbols.fit(window, num_words)).any():
            break
        if multiplier is None:
            symbols, starts, ends = _compress_runs(symbols, num_words)
        else:
            symbols, starts, ends = _compress_pairs(symbols, num_words, multiplier)
        long_idx = np.flatnonzero(symbols.length >= min_length)
        batches.append(
            symbols.take(
                long_idx[is_short[starts[long_idx]] & is_short[ends[long_idx]]]
            )
        )
    candidates = Symbols(*map(np.concatenate, zip(*batches, strict=True)))
    return candidates.take(candidates.fit(window, num_words))


def _iter_rounds() -> Iterator[np.uint64 | None]:
    """Yield None for run rounds, and the odd multiplier that picks left symbols for pair rounds."""
    for round_index in itertools.count():
        is_run_round = round_index % (PAIR_ROUNDS_PER_RUN_ROUND + 1) == 0
        yield (
            None
            if is_run_round
            else mix64(np.array([round_index], np.uint64))[0] | np.uint64(1)
        )


def _compress_runs(
    symbols: Symbols, num_words: int
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    starts, ends = _find_group_bounds(symbols.name[1:] == symbols.name[:-1])
    names = symbols.name[starts]
    runs = np.flatnonzero(ends > starts)
    names[runs] = combine_hashes(
        names[runs], (ends[runs] - starts[runs]).astype(np.uint64), _RUN_SEED
    )
    lengths = symbols.length[starts] * (ends - starts + 1).astype(np.int32)
    return (
        Symbols(
            names,
            lengths,
            *_get_dependency_span(symbols, starts - 1, ends + 1, num_words)
        ),
        starts,
        ends,
    )


def _compress_pairs(
    symbols: Symbols, num_words: int, multiplier: np.uint64
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    is_left = (symbols.name * multiplier).view(np.int64) < 0
    starts, ends = _find_group_bounds(is_left[:-1] & ~is_left[1:])
    names = symbols.name[starts]
    lengths = symbols.length[starts]
    pairs = np.flatnonzero(ends > starts)
    names[pairs] = combine_hashes(names[pairs], symbols.name[ends[pairs]], _PAIR_SEED)
    lengths[pairs] += symbols.length[ends[pairs]]
    # An unpaired symbol's span extends only to the neighbor it could have been paired with.
    span = _get_dependency_span(
        symbols, starts - ~is_left[starts], ends + is_left[ends], num_words
    )
    return Symbols(names, lengths, *span), starts, ends


def _find_group_bounds(continues_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's first and last index, given a flag for every symbol but the first."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~continues_group, [True]]))
    return boundaries[:-1], boundaries[1:] - 1


def _get_dependency_span(
    symbols: Symbols, leftmost: np.ndarray, rightmost: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's first and last word index; missing neighbors map out of bounds."""
    span_starts = np.append(symbols.first, np.int32(-1))
    span_ends = np.append(symbols.last, np.int32(num_words))
    return span_starts[leftmost], span_ends[rightmost]
