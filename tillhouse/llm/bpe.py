"""Byte-pair encoding and decoding with a vocabulary in the JSON format of ``tokenizers``.

Each distinct word is encoded once per worker and then cached, so most text costs one dictionary
lookup per word. No shuffle is required.

Python and ``tokenizers`` use different Unicode versions. Text containing a character on which they
may disagree is therefore pre-tokenized by that library, and the merges are applied here as usual.
"""

import codecs
import functools
import itertools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from tillhouse.llm.expressions import expand_struct
from tillhouse.llm.tasks import (
    to_list_array,
    to_struct_array,
    make_block_udf,
    to_python_strings,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Together these limit each worker's word cache to about 140 MB for typical text.
MAX_CACHED_WORDS = 900_000
MAX_CACHED_WORD_BYTES = 48

# Default pre-tokenization pattern for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")

_NO_SYMBOL = -1

# Prefix marking a word that must not be split again. This byte never occurs in valid UTF-8.
_WHOLE_WORD = b"\xff"

_ABOVE_CYRILLIC_PATTERN = re.compile(r"[^\x00-\u04ff]")


def encode(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token ids of the full ``text``; empty for a null or empty text.

    No special tokens are added, but any that appear in the text are mapped to their ids. The
    tokenizer file is read on the driver and defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    encode_udf = make_block_udf(
        docs_df.sparkSession,
        lambda texts: load(definition).encode_all(texts),
        "array<int>",
    )
    return docs_df.withColumn("token_ids", encode_udf("text"))


def encode_packed(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Like :func:`encode`, but add ``tokens``, a binary column of little-endian 32-bit ids.

    Intended for bulk workloads: uncached words are encoded by the compiled ``tokenizers`` model.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    pack_udf = make_block_udf(
        docs_df.sparkSession,
        lambda texts: load(definition, compiled=True).pack(texts),
        "binary",
    )
    return docs_df.withColumn("tokens", pack_udf("text"))


def decode(encoded_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``decoded_text``, the concatenated vocabulary strings for ``token_ids``.

    A byte-level decoder restores the original bytes. Without a decoder, the strings are joined
    unchanged with spaces. Null and unknown ids are skipped, and a null list gives an empty string.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    decode_udf = make_block_udf(
        encoded_df.sparkSession, lambda ids: load(definition).decode_all(ids), "string"
    )
    return encoded_df.withColumn("decoded_text", decode_udf("token_ids"))


def round_trip(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to show what a tokenizer preserves."""
    definition = read_tokenizer_definition(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = load(definition).encode_all(texts)
        return to_struct_array(
            token_ids=ids, decoded_text=load(definition).decode_all(ids)
        )

    round_trip_udf = make_block_udf(
        docs_df.sparkSession,
        encode_and_decode,
        "token_ids array<int>, decoded_text string",
    )
    return expand_struct(docs_df, round_trip_udf("text"))


def read_tokenizer_definition(tokenizer_file: str | None) -> bytes:
    """Read a tokenizer file, raising ``ValueError`` if it requires an unsupported feature."""
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_bytes()
    load(definition)
    return definition


@functools.lru_cache(maxsize=2)
def load(definition: bytes, compiled: bool = False) -> "Tokenizer":
    """Return the per-process tokenizer for a definition; its word cache is reused across tasks."""
    return (CompiledTokenizer if compiled else Tokenizer)(json.loads(definition))


class MergeRules:
    """Ranked BPE rules for merging pairs of adjacent symbols."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self._rules = rules
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge the best-ranked pair, leftmost first, until no merges remain, in O(n log n).

        The symbols form a doubly linked list and candidate merges are kept in a heap. An entry
        whose symbols have since been merged with others is stale and is skipped when popped.
        """
        rules, get_rank = self._rules, self._ranks.get
        ranks = enumerate(map(get_rank, itertools.pairwise(symbols)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(heap)
        # One sentinel serves both before the first symbol (at index -1) and after the last.
        symbols = [*symbols, _NO_SYMBOL]
        prev_links = list(range(-1, len(symbols)))
        next_links = list(range(1, len(symbols)))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = rules[rank]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            next_links[pos] = next_pos = next_links[right_pos]
            prev_links[next_pos], prev_pos = pos, prev_links[pos]
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Tokenizer:
    """Byte-level BPE with normalization, pre-tokenization and an optional end-of-word suffix."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        alphabet = _build_byte_alphabet()
        vocabulary = model["vocab"]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        pairs = _parse_merge_pairs(model)
        self._merges = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._inner_ids = [vocabulary[char] for char in alphabet]
        self._final_ids = [vocabulary[char + end_of_word_suffix] for char in alphabet]

        self._split = regex.compile(_get_split_pattern(spec["pre_tokenizer"])).findall
        self._drops_spaces = " " not in "".join(self._split(" a  1 . 's "))
        self._normalizers = _normalizers(spec["normalizer"], self._drops_spaces)
        preprocessing_spec = {
            **spec,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(json.dumps(preprocessing_spec))
        self._byte_of = {char: byte for byte, char in enumerate(alphabet)}
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._ids_of = _BoundedCache(
            self._encode_stretch if self._drops_spaces else self._encode_word
        )

        self._restores_bytes = spec["decoder"] is not None
        self._strings = self._strings_by_id(vocabulary)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encoded = [self._encode_text(text) for text in to_python_strings(texts)]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(np.cumsum([0, *map(len, encoded)]) // ids.itemsize, ids)

    def pack(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids packed into bytes."""
        return pa.array(
            [self._encode_text(text) for text in to_python_strings(texts)], pa.binary()
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(self._strings)))
        tokens = self._strings.take(np.delete(ids, unknown_indices))
        token_lists = to_list_array(
            offsets - np.searchsorted(unknown_indices, offsets), tokens
        )
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_text(self, text: str) -> bytes:
        encoded_parts = []
        for segment in self._specials.split(text):
            if segment in self._special_ids:
                encoded_parts.append(array("i", [self._special_ids[segment]]).tobytes())
                continue
            if _has_recent_character(segment):
                encoded_parts += map(
                    self._ids_of.__getitem__, self._library_words(segment)
                )
                continue
            for normalize in self._normalizers:
                segment = normalize(segment)
            cache_keys = (
                segment.encode().split() if self._drops_spaces else self._words(segment)
            )
            encoded_parts += map(self._ids_of.__getitem__, cache_keys)
        return b"".join(encoded_parts)

    def _words(self, text: str) -> list[bytes]:
        return [word.encode() for word in self._split(text)]

    def _library_words(self, text: str) -> list[bytes]:
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        prefix = _WHOLE_WORD if self._drops_spaces else b""
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [prefix + bytes(map(self._byte_of.get, word)) for word, _ in words]

    def _encode_stretch(self, chunk: bytes) -> bytes:
        """Encode a whitespace-delimited chunk, which the pattern may split into several words."""
        if chunk.startswith(_WHOLE_WORD):
            return self._encode_word(chunk.removeprefix(_WHOLE_WORD))
        cache, encoded_parts = self._ids_of, []
        for text in self._split(chunk.decode()):
            word = text.encode()
            if word == chunk:
                return self._encode_word(word)
            encoded_parts.append(
                cache.get(word) or cache.remember(word, self._encode_word(word))
            )
        return b"".join(encoded_parts)

    def _encode_word(self, word: bytes) -> bytes:
        symbols = list(map(self._inner_ids.__getitem__, word))
        symbols[-1] = self._final_ids[word[-1]]
        return array("i", self._merges.apply(symbols)).tobytes()

    def _strings_by_id(self, vocabulary: dict[str, int]) -> pa.Array:
        tokens_by_id = {
            token_id: (
                bytes(map(self._byte_of.get, token))
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in vocabulary.items()
            if token not in self._special_ids
        }
        tokens_by_id |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        return pa.array(
            [tokens_by_id[token_id] for token_id in range(len(tokens_by_id))],
            pa.binary(),
        )


class CompiledTokenizer(Tokenizer):
    """Tokenizer using the compiled BPE model: same ids, with merges about three times as fast."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        model = spec["model"]
        self._letters = "".join(_build_byte_alphabet())
        self._tokenize = tokenizers.models.BPE(
            model["vocab"],
            _parse_merge_pairs(model),
            end_of_word_suffix=model.get("end_of_word_suffix") or "",
            cache_capacity=0,
        ).tokenize

    def _encode_word(self, word: bytes) -> bytes:
        tokens = self._tokenize(codecs.charmap_decode(word, "strict", self._letters)[0])
        return array("i", [token.id for token in tokens]).tobytes()


class _BoundedCache(dict):
    """Cache of ``compute`` results. Evicts the newest entries, since common words appear early."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: bytes) -> bytes:
        return self.remember(key, self._compute(key))

    def remember(self, key: bytes, value: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            for _ in range(MAX_CACHED_WORDS // 4):
                self.popitem()
        if len(key) <= MAX_CACHED_WORD_BYTES:
            self[key] = value
        return value


def _has_recent_character(text: str) -> bool:
    return not text.isascii() and any(
        map(_is_recent, set(_ABOVE_CYRILLIC_PATTERN.findall(text)))
    )


@functools.lru_cache(maxsize=1 << 16)
def _is_recent(character: str) -> bool:
    """Return whether a character is unassigned or its category has changed since Unicode 3.2.

    Punctuation and symbols without a decomposition are exempt.
    """
    category = unicodedata.category(character)
    if category[0] in "PS" and not unicodedata.decomposition(character):
        return False
    return category == "Cn" or category != unicodedata.ucd_3_2_0.category(character)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = itertools.count(256)
    printable = (chr(byte).isprintable() and chr(byte) != " " for byte in range(256))
    return [
        chr(byte if is_printable else next(substitutes))
        for byte, is_printable in enumerate(printable)
    ]


def _parse_merge_pairs(model: dict) -> list[tuple[str, str]]:
    return [
        tuple(rule.split(" ") if isinstance(rule, str) else rule)
        for rule in model["merges"]
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _check_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [flag for flag in _UNSUPPORTED_TOKEN_FLAGS if token.get(flag)]
    if model["type"] != "BPE":
        unsupported.append(model["type"])
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(decoder["type"])
    if unsupported:
        raise ValueError(f"Unsupported tokenizer features: {sorted(set(unsupported))}")


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match _get_stage_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {pre_tokenizer}")


def _normalizers(
    normalizer: dict | None, drops_spaces: bool
) -> list[Callable[[str], str]]:
    functions = []
    for step in _get_stage_steps(normalizer, "normalizers"):
        match step:
            case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
                functions.append(functools.partial(unicodedata.normalize, form))
            case {"type": "Lowercase"}:
                functions.append(_lower_each_character)
            case {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            } if drops_spaces:
                continue
            case _:
                raise ValueError(f"Unsupported normalizer: {step}")
    return functions


def _lower_each_character(text: str) -> str:
    # str.lower alone would convert a capital sigma at the end of a word to its final form.
    return text.replace("Σ", "σ").lower()
