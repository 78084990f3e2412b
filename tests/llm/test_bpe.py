"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import functools
import hashlib
import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tillhouse.llm import bpe, queries

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        " ",
        "\n",
        "the",
        "aaa",
        "Σ",
        "😀",
        "漢字",
        "42",
    ]
)
CHARACTERS = st.characters(max_codepoint=0x4FF) | st.characters(codec="utf-8")
TEXTS = st.lists(FRAGMENTS | CHARACTERS).map("".join)


def tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@functools.cache
def both(name):
    implementations = [
        bpe.load(bpe.read_tokenizer_definition(tokenizer_path(name)), compiled)
        for compiled in (False, True)
    ]
    return implementations, Tokenizer.from_file(tokenizer_path(name))


def reference_round_trip(name, text):
    reference_tokenizer = both(name)[1]
    token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, reference_tokenizer.decode(token_ids, skip_special_tokens=False)


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_entries():
    merges = bpe.MergeRules([(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)])
    assert merges.apply([1, 2, 3]) == [123]
    assert merges.apply([1, 1, 1]) == [11, 1]
    assert merges.apply([1, 1, 2, 4]) == [1, 12, 4]
    assert merges.apply([]) == []


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, max_examples=300)
@given(text=TEXTS)
def test_encoding_and_decoding_match_reference(name, text):
    for tokenizer in both(name)[0]:
        token_ids = tokenizer.encode_all(pa.array([text]))
        assert (
            token_ids[0].as_py(),
            tokenizer.decode_all(token_ids)[0].as_py(),
        ) == reference_round_trip(name, text)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@pytest.mark.parametrize(
    "code", [0x088F, 0x1ABF, 0x1C89, 0x1DFA, 0xA7CB, 0x10D50, 0x323B0]
)
def test_unicode_version_dependent_characters_match_reference(name, code):
    text = (
        f"Ab{chr(code)}\N{COMBINING DOT BELOW}c {chr(code)}'s 1{chr(code)}! plain words"
    )
    for tokenizer in both(name)[0]:
        assert (
            tokenizer.encode_all(pa.array([text]))[0].as_py()
            == reference_round_trip(name, text)[0]
        )


def test_rejects_unsupported_tokenizer():
    spec = json.loads(bpe.read_tokenizer_definition(None))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Tokenizer(spec)
