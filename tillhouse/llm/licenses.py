"""Detect license names and notices using a positional inverted index of their rarest words.

Only each template's words with the highest inverse document frequency (IDF) are indexed. When a
text contains one, its postings give candidate start positions for the template. Candidates
supported by enough rare words are then verified: all key phrases must be at their expected
positions, and most of the template text must match.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.llm.expressions import expand_struct
from tillhouse.llm.license_templates import NAMES, NOTICES
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.words import NOT_ALPHANUMERIC

RARE_WORDS_PER_TEMPLATE = 8

_SCAN_RESULT_SCHEMA = """
    n_words long,
    license_matches array<struct<
        label string, template string, first_word long, last_word long, score double>>
"""

_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = NAMES,
    notices: Mapping[str, str] = NOTICES,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan ``text`` for license names and notices, adding ``n_words`` and ``license_matches``.

    Matching ignores case and ASCII punctuation, such as comment markers. Each match has a
    ``label``, a ``template``, zero-based ``first_word`` and ``last_word`` positions, and a
    ``score``: the fraction of the template's IDF weight that matched. Null and empty texts have no
    words and no matches. Each row is scanned in full and independently, without a shuffle.
    """
    index = LicenseIndex(names, notices, min_score)
    return expand_struct(
        docs, make_text_udf(docs.sparkSession, index.scan, _SCAN_RESULT_SCHEMA)("text")
    )


class LicenseMatch(NamedTuple):
    """A span of text that matches a license name or notice."""

    label: str
    template: str
    first_word: int
    last_word: int
    score: float


@dataclass(frozen=True, eq=False)
class _Template:
    """A tokenized license name or notice.

    ``slack`` is the maximum shift in word position allowed for insertions and deletions.
    """

    label: str
    name: str
    words: list[bytes]
    key_phrases: list[range]
    slack: int

    @classmethod
    def of_name(cls, name: str, label: str) -> "_Template":
        words = _split(name)
        return cls(label, name, words, [range(len(words))], slack=0)

    @classmethod
    def of_notice(cls, label: str, notice: str) -> "_Template":
        words, key_phrases = [], []
        for i, segment in enumerate(map(_split, re.split(r"\{\{|\}\}", notice))):
            if i % 2:
                key_phrases.append(range(len(words), len(words) + len(segment)))
            words += segment
        return cls(
            label, f"{label} notice", words, key_phrases, slack=8 + len(words) // 4
        )

    @property
    def quorum(self) -> int:
        """The minimum number of indexed words that must match: all for names, half for notices."""
        num_indexed = min(len(self.words), RARE_WORDS_PER_TEMPLATE)
        return math.ceil(num_indexed / 2) if self.slack else num_indexed


class LicenseIndex:
    """An inverted index from each template's rarest words to (template, position) postings."""

    def __init__(
        self, names: Mapping[str, str], notices: Mapping[str, str], min_score: float
    ):
        templates = [_Template.of_name(*entry) for entry in names.items()]
        templates += [_Template.of_notice(*entry) for entry in notices.items()]
        doc_freq = Counter(
            word for template in templates for word in set(template.words)
        )
        self._idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        self._min_score = min_score
        self._postings: dict[bytes, list[tuple[_Template, int]]] = {}
        for template in templates:
            ranked_words = sorted(
                enumerate(template.words), key=self._rarity, reverse=True
            )
            for position, word in ranked_words[:RARE_WORDS_PER_TEMPLATE]:
                self._postings.setdefault(word, []).append((template, position))

    def scan(self, text: str) -> tuple[int, list[LicenseMatch]]:
        """Return the word count of ``text`` and its license matches, sorted by position."""
        words = _split(text)
        matches = {
            match
            for template, starts in self._proposed_starts(words).items()
            for start in _find_candidate_starts(sorted(starts), template)
            if (match := self._verify(words, template, start))
        }
        return len(words), sorted(matches, key=lambda match: (match.first_word, match))

    def _rarity(self, posting: tuple[int, bytes]) -> tuple[float, int]:
        return self._idf[posting[1]], len(posting[1])

    def _proposed_starts(self, words: list[bytes]) -> dict[_Template, list[int]]:
        rare_words = self._postings.keys() & words
        hit_counts = Counter(
            template for word in rare_words for template, _ in self._postings[word]
        )
        candidates = {
            template
            for template, count in hit_counts.items()
            if count >= template.quorum
        }
        starts = defaultdict(list)
        if candidates:
            for text_position in [
                i for i, word in enumerate(words) if word in rare_words
            ]:
                for template, template_position in self._postings[words[text_position]]:
                    if template in candidates:
                        starts[template].append(text_position - template_position)
        return starts

    def _verify(
        self, words: list[bytes], template: _Template, start: int
    ) -> LicenseMatch | None:
        for phrase in template.key_phrases:
            phrase_words, expected_start = (
                template.words[phrase.start : phrase.stop],
                start + phrase.start,
            )
            search_range = range(
                max(expected_start - template.slack, 0),
                expected_start + template.slack + 1,
            )
            if not any(
                words[i : i + len(phrase)] == phrase_words for i in search_range
            ):
                return None
        offset = max(start - template.slack, 0)
        passage = words[offset : start + len(template.words) + template.slack]
        matcher = SequenceMatcher(None, template.words, passage, autojunk=False)
        blocks = matcher.get_matching_blocks()[:-1]
        matched_words = [
            word
            for block in blocks
            for word in template.words[block.a : block.a + block.size]
        ]
        score = sum(map(self._idf.get, matched_words)) / sum(
            map(self._idf.get, template.words)
        )
        if not blocks or score < self._min_score:
            return None
        first_word = offset + blocks[0].b
        last_word = offset + blocks[-1].b + blocks[-1].size - 1
        return LicenseMatch(template.label, template.name, first_word, last_word, score)


def _split(text: str) -> list[bytes]:
    return text.encode().lower().translate(_TO_SPACES).split()


def _find_candidate_starts(starts: list[int], template: _Template) -> Iterator[int]:
    """Yield the median of each cluster of sorted starts with at least ``template.quorum`` hits."""
    cluster_start = 0
    while cluster_start < len(starts):
        cluster_end = bisect_right(starts, starts[cluster_start] + template.slack)
        if cluster_end - cluster_start >= template.quorum:
            yield starts[(cluster_start + cluster_end) // 2]
            cluster_start = cluster_end
        else:
            cluster_start += 1
