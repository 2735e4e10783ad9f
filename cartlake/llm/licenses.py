"""Detect license texts and notices by aligning documents to templates with patience diff.

Matching ignores case, punctuation, comment markers and line breaks. A template matches if its required phrases are
present and at least ``min_coverage`` of its words align within a region about 1.5 times the template's length.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, lit, try_element_at

from cartlake.llm.arrays import (
    WordSpans,
    map_texts,
    lengths_to_offsets,
    split_normalized_words,
)
from cartlake.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from cartlake.llm.patience import align

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("terms", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("coverage", pa.float64()),
        ]
    )
)


class _Match(NamedTuple):
    """A match spanning words ``first`` to ``last``. ``merit`` is its score: matched minus missing template words."""

    merit: int
    first: int
    last: int
    coverage: float
    template: LicenseTemplate


class _TemplateMatcher:
    """Matches a single license template against texts using word hashes."""

    def __init__(self, template: LicenseTemplate):
        parts = split_normalized_words(pa.array(re.split("[{}]", template.text)))
        self._template = template
        self._words = parts.hashes().tolist()
        self._phrases = [
            range(start, end)
            for start, end in zip(parts.first[1::2], parts.first[2::2])
        ]
        if not self._phrases or not all(self._phrases):
            raise ValueError(
                f"a template of {template.license} needs a required phrase in braces"
            )
        self.required = {self._words[pos] for phrase in self._phrases for pos in phrase}
        if len(self._occurrences(parts.hashes())) > 1:
            raise ValueError(
                f"a template of {template.license} repeats its first required phrase"
            )

    def _occurrences(self, word_hashes: np.ndarray) -> list[int]:
        """Return the start position of each occurrence of the first required phrase."""
        starts = np.arange(len(word_hashes) - len(self._phrases[0]) + 1)
        for shift, template_pos in enumerate(self._phrases[0]):
            starts = starts[word_hashes[starts + shift] == self._words[template_pos]]
        return starts.tolist()

    def _regions(self, word_hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield a candidate word range around each occurrence of the first required phrase.

        Ranges are clipped at neighboring occurrences so that repeated words do not invalidate alignment anchors.
        """
        phrase = self._phrases[0]
        starts = self._occurrences(word_hashes)
        before, after = (
            3 * num_words // 2 + 2
            for num_words in (phrase.start, len(self._words) - phrase.stop)
        )
        for prev_start, start, next_start in zip(
            [-len(phrase), *starts], starts, [*starts[1:], len(word_hashes)]
        ):
            yield max(start - before, prev_start + len(phrase)), min(
                start + len(phrase) + after, next_start
            )

    def matches(self, word_hashes: np.ndarray, min_coverage: float) -> Iterator[_Match]:
        for start, end in self._regions(word_hashes):
            pairs = align(word_hashes[start:end].tolist(), self._words)
            shifts = {
                template_pos: text_pos - template_pos
                for text_pos, template_pos in pairs
            }
            phrases_match = all(
                p[0] in shifts and len({shifts.get(pos) for pos in p}) == 1
                for p in self._phrases
            )
            if (
                phrases_match
                and (coverage := len(pairs) / len(self._words)) >= min_coverage
            ):
                score = 2 * len(pairs) - len(self._words)
                yield _Match(
                    score,
                    start + pairs[0][0],
                    start + pairs[-1][0],
                    coverage,
                    self._template,
                )


class LicenseScanner:
    """Scans texts for licenses, aligning each text only to templates whose required words it contains."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_coverage: float = 0.8,
    ):
        self._matchers = [_TemplateMatcher(template) for template in templates]
        self._min_coverage = min_coverage
        self._required = np.array(
            sorted(set().union(*(matcher.required for matcher in self._matchers))),
            np.uint64,
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        required_indices = (
            pc.index_in(pa.array(hashes), pa.array(self._required))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(required_indices >= 0)
        has_word = np.zeros((len(self._required), len(texts)), bool)
        has_word[
            required_indices[positions],
            np.searchsorted(words.first, positions, side="right") - 1,
        ] = True

        matches = defaultdict(list)
        for matcher in self._matchers:
            rows = np.searchsorted(
                self._required, np.array(list(matcher.required), np.uint64)
            )
            for text_index in np.flatnonzero(has_word[rows].all(0)).tolist():
                matches[text_index] += matcher.matches(
                    hashes[words.first[text_index] : words.first[text_index + 1]],
                    self._min_coverage,
                )
        return pa.array(
            [
                _resolve_overlaps(matches[i], words, i) if matches[i] else []
                for i in range(len(texts))
            ],
            _MATCHES_TYPE,
        )


def _resolve_overlaps(
    matches: list[_Match], words: WordSpans, text_index: int
) -> list[tuple]:
    """Greedily select non-overlapping matches by score and return them in text order with code point offsets."""
    word_slice = slice(words.first[text_index], words.first[text_index + 1])
    text_start = words.text_starts[text_index]
    starts = words.starts[word_slice] - text_start
    lengths = words.lengths[word_slice]
    code_points = lengths_to_offsets(
        words.data[text_start : words.text_starts[text_index + 1]] >> 6 != 0b10
    )
    is_covered = np.zeros(len(starts), bool)
    selected = []
    for _, first, last, coverage, template in sorted(
        matches, key=lambda match: -match.merit
    ):
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            start, end = code_points[
                [starts[first], starts[last] + lengths[last]]
            ].tolist()
            selected.append((template.license, template.terms, start, end, coverage))
    return sorted(selected, key=lambda match: match[2])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` array of (license, terms, start, end, coverage) in text order, empty if nothing matches.

    Positions are zero-based code point offsets with an exclusive end. Coverage is the fraction of template words that
    align. Overlaps are resolved by score (matched minus missing words), with ties going to the earlier template.
    Null text has no licenses. All rows and columns are preserved, but an existing ``licenses`` column is replaced.
    """
    return docs.withColumn(
        "licenses",
        map_texts(LicenseScanner(templates, min_coverage).scan, _MATCHES_TYPE),
    )


def get_strictest_terms(licenses: Column) -> Column:
    """Return the most restrictive of ``TERMS`` among the matches, or null if there is none."""
    matched_terms = F.filter(
        lit(list(TERMS)), lambda terms: array_contains(licenses["terms"], terms)
    )
    return try_element_at(matched_terms, lit(-1))
