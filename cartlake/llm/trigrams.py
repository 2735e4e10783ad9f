"""Prefiltering for regular expression search using an inverted trigram index.

Based on Cox, "Regular Expression Matching with a Trigram Index". Trigrams are three UTF-8 bytes with ASCII
letters lowercased, so one index supports patterns in either case.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import get_text_buffers

# Character classes and sets of alternatives above these sizes are not expanded. This only makes the query less selective.
_LARGEST_CLASS, _MOST_STRINGS = 8, 64


class TrigramQuery(NamedTuple):
    """A boolean AND or OR query over trigrams and subqueries."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


FULL_SCAN = TrigramQuery(True, frozenset())


def _combine(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = set(queries)
    if not needs_all and FULL_SCAN in queries:
        return FULL_SCAN
    queries.discard(FULL_SCAN)
    return (
        queries.pop()
        if len(queries) == 1
        else TrigramQuery(needs_all, frozenset(queries))
    )


def _as_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _combine(
        False,
        (
            TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in known
        ),
    )


def _analyze_regex_item(opcode: str, operand) -> set[bytes] | TrigramQuery:
    """Return the set of strings a regex item can match if it is small, otherwise a query that every match satisfies."""
    if opcode == "LITERAL":
        return {chr(operand).encode(errors="replace").lower()}
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}
    if (
        opcode == "IN"
        and len(operand) <= _LARGEST_CLASS
        and all(kind.name == "LITERAL" for kind, _ in operand)
    ):
        return set().union(
            *(_analyze_regex_item("LITERAL", code_point) for _, code_point in operand)
        )
    if opcode == "SUBPATTERN" and not operand[1] & re.UNICODE:
        return _analyze_regex_sequence(operand[3])
    if opcode == "BRANCH":
        branches = [_analyze_regex_sequence(branch) for branch in operand[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _combine(False, map(_as_query, branches))
    if opcode.endswith("_REPEAT"):
        min_repeats = operand[0]
        max_repeats = operand[1]
        body = _analyze_regex_sequence(operand[2])
        if max_repeats == 1 and isinstance(body, set):
            return body if min_repeats else body | {b""}
        return _as_query(body) if min_repeats else FULL_SCAN
    return FULL_SCAN


def _analyze_regex_sequence(items: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    required, exact_strings = [], {b""}
    for opcode, operand in items:
        item_result = _analyze_regex_item(opcode.name, operand)
        if isinstance(item_result, TrigramQuery):
            required, exact_strings = [*required, exact_strings, item_result], {b""}
        elif len(exact_strings) * len(item_result) > _MOST_STRINGS:
            required, exact_strings = [*required, exact_strings], item_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item_result
            }
    return (
        _combine(True, map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text containing a match under ``re.ASCII``. May return ``FULL_SCAN``."""
    return _as_query(_analyze_regex_sequence(regex_parser.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index over one shard of texts, mapping each given trigram to a sorted posting list of row indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        data, offsets = get_text_buffers(pc.ascii_lower(texts))
        codes = np.array(
            [int.from_bytes(trigram, "little") for trigram in trigrams], np.uint32
        )
        text_codes = (
            np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=(1,)) & 0xFFFFFF
        )
        is_indexed = np.zeros(2**24, bool)
        is_indexed[codes] = True
        positions = np.flatnonzero(is_indexed.take(text_codes))
        row_indices = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + 3 <= offsets[row_indices + 1]
        self._entries = np.unique(
            (text_codes[positions].astype(np.int64) << 32 | row_indices)[in_bounds]
        )
        self._size = len(texts)

    def _postings(self, trigram: bytes) -> np.ndarray:
        code = int.from_bytes(trigram, "little")
        start, end = np.searchsorted(self._entries, [code << 32, code + 1 << 32])
        return self._entries[start:end] & 0xFFFFFFFF

    def candidates(self, query: TrigramQuery) -> np.ndarray:
        """Return the row indices of the texts that satisfy a query over the indexed trigrams."""
        postings = (
            self._postings(term) if isinstance(term, bytes) else self.candidates(term)
            for term in query.terms
        )
        if not query.needs_all:
            return reduce(np.union1d, postings)
        remaining = np.arange(self._size)
        for row_indices in postings:
            if not len(
                remaining := np.intersect1d(remaining, row_indices, assume_unique=True)
            ):
                break
        return remaining
