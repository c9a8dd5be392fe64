"""License detection using the Dice coefficient of word bigrams.

A license is a small part of most documents, so templates are compared with passages: contiguous word sequences that
may begin and end mid-sentence. A notice gives its name and version last, so a passage shorter than the template must
end with the template's final bigram, or at a sentence or line boundary. Otherwise the opening words of a notice for an
unknown license would match a known one.

Two multisets can reach a Dice coefficient ``t`` only if the smaller is at least ``t / (2 - t)`` times the size of the
larger. This bound prunes templates that share too few bigrams with a document and caps the passage length. It never
causes false negatives.
"""

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, chain, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from loupe.errors import SizeLimitError
from loupe.llm.license_templates import TEMPLATES
from loupe.llm.texts import map_texts
from loupe.runtime import ensure_min_partitions

MAX_TEMPLATE_CHARACTERS = 8 << 20
_SENTENCE_END = re.compile(rb"\n|(?<=[.!?])\s")
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_EPSILON = 1e-9
_SIZE_KEY = attrgetter("size")


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``licenses``, an array of ``(license, dice)`` matches by descending score, and ``license``, the top match.

    ``templates`` holds ``(name, text)`` pairs; a name may have several templates. When passages overlap, only the
    highest-scoring one is kept. Ties are broken by the longer template, then by the name that sorts first.

    NULL, empty and unlicensed texts get an empty array and a NULL ``license``. Duplicate rows each get a result.
    Existing columns with the output names are overwritten, and empty input returns an empty DataFrame.
    """
    if (
        sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise SizeLimitError(
            f"Licence templates may have at most {MAX_TEMPLATE_CHARACTERS:,} characters in all."
        )
    matches = map_texts(
        text,
        LicenseMatcher(templates, threshold).match,
        "array<struct<license: string, dice: double>>",
    )
    return (
        ensure_min_partitions(docs)
        .withColumn("licenses", matches)
        .withColumn("license", get("licenses", 0)["license"])
    )


class _Template(NamedTuple):
    license: str
    bigrams: Counter
    size: int
    ending: tuple[bytes, bytes]


class _Match(NamedTuple):
    dice: float
    size: int
    license: str
    words: range


class LicenseMatcher:
    """Matches text against license templates, which are stored as bigram multisets sorted by size."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        tokenized = (
            (name, list(pairwise(_words(normalize(text.encode())))))
            for name, text in templates
        )
        parsed = (
            _Template(name, Counter(bigrams), len(bigrams), bigrams[-1])
            for name, bigrams in tokenized
            if bigrams
        )
        self.templates = sorted(parsed, key=_SIZE_KEY)
        self.known = frozenset().union(
            *(template.bigrams for template in self.templates)
        )
        self.holders = {bigram: [] for bigram in self.known}
        for index, template in enumerate(self.templates):
            for bigram in template.bigrams.elements():
                self.holders[bigram].append(index)
        self.threshold = threshold - _EPSILON
        self.size_ratio = self.threshold / (2 - self.threshold)

    def match(self, text: bytes) -> list[tuple[str, float]]:
        """Return each license found in ``text`` with its best Dice coefficient, by descending score."""
        text = normalize(text)
        known_bigrams = self.known.intersection(pairwise(_words(text)))
        overlaps = Counter(chain.from_iterable(map(self.holders.get, known_bigrams)))
        candidate_ids = (
            i
            for i, count in overlaps.items()
            if count >= self.size_ratio * self.templates[i].size
        )
        candidates = [self.templates[i] for i in sorted(candidate_ids)]
        if not candidates:
            return []
        sentences = [
            words
            for sentence in _SENTENCE_END.split(text)
            if (words := _words(sentence))
        ]
        best_scores, matched_positions = {}, set()
        for match in sorted(
            self._matches(sentences, candidates),
            key=lambda m: (-m.dice, -m.size, m.license),
        ):
            if matched_positions.isdisjoint(match.words):
                matched_positions.update(match.words)
                best_scores.setdefault(match.license, match.dice)
        return list(best_scores.items())

    def _matches(
        self, sentences: list[list[bytes]], templates: list[_Template]
    ) -> Iterable[_Match]:
        """Yield a match for every passage and template whose Dice coefficient meets the threshold.

        Passages only start at a bigram in the template, since dropping any other leading bigram improves the score.
        """
        bigrams = list(pairwise(chain.from_iterable(sentences)))
        sentence_ends = set(accumulate(map(len, sentences)))
        known_bigrams = [
            (pos, bigram) for pos, bigram in enumerate(bigrams) if bigram in self.known
        ]
        for template in templates:
            max_size = int(template.size / self.size_ratio)
            for start in (
                pos for pos, bigram in known_bigrams if bigram in template.bigrams
            ):
                unmatched, overlap = dict(template.bigrams), 0
                for size, bigram in enumerate(bigrams[start : start + max_size], 1):
                    if unmatched.get(bigram):
                        unmatched[bigram] -= 1
                        overlap += 1
                    dice = 2 * overlap / (size + template.size)
                    stop = start + size + 1
                    is_valid_end = (
                        size >= template.size
                        or bigram == template.ending
                        or stop in sentence_ends
                    )
                    if is_valid_end and dice >= self.threshold:
                        yield _Match(
                            dice, template.size, template.license, range(start, stop)
                        )


def normalize(text: bytes) -> bytes:
    """Apply NFKC, lowercase, replace non-ASCII punctuation with spaces and standardize the spelling of "license"."""
    if not text.isascii():
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).lower()
        text = _NON_ASCII_PUNCTUATION.sub(" ", normalized).encode()
    return text.lower().replace(b"licenc", b"licens")


def _words(text: bytes) -> list[bytes]:
    return text.translate(_PUNCTUATION_TO_SPACE).split()
