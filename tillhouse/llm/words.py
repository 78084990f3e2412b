"""Tokenize a block of texts into NumPy arrays of word offsets and 64-bit hashes."""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Hashing is vectorized in 8-byte chunks for words up to this size; longer ones are hashed in turn.
_SHORT_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each ordered pair. Pairs that collide under one seed do not collide under another."""
    return mix64(left * (_GOLDEN_RATIO_64 ^ np.uint64(seed << 33 | seed << 1)) + right)


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(
            hashes[:-step], hashes[step:], seed * width + current_width
        )
        current_width += step
    return hashes


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class Words:
    """A tokenized block of texts, stored as offsets into one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]``, is
    followed by one newline, and spans word indices ``[bounds[t], bounds[t + 1])``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize on ``separators``, which must include newline. ``lower`` affects only ASCII."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        text_starts = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        )
        data = terminated.buffers()[2][: text_starts[-1]].to_pybytes()
        word_mask = data.translate(bytes(code not in separators for code in range(256)))
        edges = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        bounds = np.searchsorted(starts, text_starts)
        return cls(data.lower() if lower else data, starts, ends, text_starts, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def cut_to(self, max_bytes: int) -> "Words":
        """Return a copy with each word truncated to ``max_bytes`` bytes."""
        return replace(self, ends=np.minimum(self.ends, self.starts + max_bytes))

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash the full content of each word, or only of those selected by ``indices``."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        starts = self.starts[indices]
        ends = self.ends[indices]
        lengths = ends - starts

        def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offset, 8)]
            return uint64_view[starts[word_indices] + offset] & byte_masks

        hashes = combine_hashes(lengths.astype(np.uint64), read_chunk(slice(None), 0))
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[remaining] = combine_hashes(
                hashes[remaining], read_chunk(remaining, offset)
            )
            remaining = remaining[lengths[remaining] > offset + 8]
        for index in remaining:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : ends[index]]
            )
        return hashes


def distinct_per_text(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values and their bounds. Reorders ``values`` in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)
