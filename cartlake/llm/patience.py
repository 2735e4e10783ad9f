"""Word-level alignment of a text against a template using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _index_unique_words(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence is kept. In
    each gap, matches are first extended from the adjacent anchors. The rest is then aligned the same way, since
    words that repeat globally can be unique within a gap.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, tmpl_lo), (text_hi, tmpl_hi) = gaps.pop()
        while (
            tmpl_lo >= 0
            and text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_lo + 1] == template[tmpl_lo + 1]
        ):
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
            pairs.append((text_lo, tmpl_lo))
        while (
            tmpl_hi < len(template)
            and text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        tmpl_positions = _index_unique_words(template, tmpl_lo + 1, tmpl_hi)
        candidates = [
            (pos, tmpl_positions[word])
            for word, pos in _index_unique_words(text, text_lo + 1, text_hi).items()
            if word in tmpl_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            gaps += pairwise([(text_lo, tmpl_lo), *anchors, (text_hi, tmpl_hi)])
    return sorted(pairs)
