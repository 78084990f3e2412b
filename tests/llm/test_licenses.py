"""Tests for license detection on modified notices, plus a brute-force reference scanner."""

import random
import re

import pytest
from tillhouse.llm import queries
from tillhouse.llm.license_templates import NAMES, NOTICES
from tillhouse.llm.licenses import LicenseIndex

INDEX = LicenseIndex(NAMES, NOTICES, min_score=0.7)
BASE_LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def get_notice_text(label):
    return " ".join(re.sub("[{}]", "", NOTICES[label]).split())


def find_notices(text):
    return [match for match in INDEX.scan(text)[1] if match.template.endswith("notice")]


def brute_force_scan(text):
    lowercase_text = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_edits_lower_score_and_changed_key_phrase_prevents_match():
    # Both variants of the notice are synthetic.
    edited_notice = (
        get_notice_text("mit")
        .replace("any person", "any kind person or robot")
        .replace("merge, ", "")
    )
    [match] = find_notices(edited_notice)
    assert 0.9 < match.score < 1
    assert not find_notices(
        get_notice_text("mit").replace("without restriction", "with restriction")
    )


def test_out_of_order_rare_words_do_not_match():
    assert INDEX.scan(" ".join(reversed(get_notice_text("bsd").split())))[1] == []
    assert (
        INDEX.scan("License: MIT is a school, and the Apache hold a driving license.")[
            1
        ]
        == []
    )
