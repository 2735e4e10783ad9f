"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's text
(Berglund and van der Merwe, "Formalizing BPE Tokenization"). So of all tokens that end at a position, exactly one
is compatible with the last token of the preceding prefix, and the count there is that prefix's count plus one.

Supports ``tokenizers`` definitions that apply NFC normalization and lowercasing, drop whitespace, split on
``WORD_PATTERN`` and use an end-of-word suffix.
"""

import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache
from math import inf
from os.path import commonprefix

from tokenizers import Tokenizer

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_CONTRACTIONS = frozenset(
    part for part in WORD_PATTERN.split("|") if part.startswith("'")
)
_CONTRACTION_STARTS = frozenset(
    word[:size] for word in _CONTRACTIONS for size in range(1, len(word))
)

# Character kinds: dropped, a standalone word, part of a run of letters, or part of a run of punctuation or symbols.
_DROPPED, _ALONE, _LETTER, _SIGN = range(4)
_WORD_START = -1
_SHARED_CHARACTERS = 64
_MAX_CACHE_ENTRIES = 200_000


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer is not supported by this module."""
    config = json.loads(definition)
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if normalizers != _NORMALIZERS or patterns != [{"Regex": WORD_PATTERN}, None]:
        raise ValueError(
            "the tokenizer must be a lower-casing BPE that splits words by WORD_PATTERN"
        )
    if not config["model"].get("end_of_word_suffix") or any(
        token["normalized"] for token in config["added_tokens"]
    ):
        raise ValueError(
            "the tokenizer must mark word ends, and match added tokens as they are written"
        )


class _MergeTree:
    """A vocabulary's BPE merge tree, used to check whether two tokens can be adjacent."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(model["merges"])
        }
        self._made: dict[int, tuple[int, int, int]] = {}
        self.unreachable = {vocab[left + right] for left, right in model["merges"]}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocab[left], vocab[right]
            if self.unreachable.isdisjoint(pair) and self.fit(*pair, before=rank):
                self._made[vocab[left + right]] = rank, *pair
                self.unreachable.discard(vocab[left + right])

    def fit(self, left: int, right: int, before: float = inf) -> bool:
        """Undo the tokens' merges, latest first, and check that no merge across their boundary takes priority."""
        while self._ranks.get((left, right), inf) >= before:
            left_merge = self._made.get(left)
            right_merge = self._made.get(right)
            if left_merge and (not right_merge or left_merge[0] > right_merge[0]):
                before, _, left = left_merge
            elif right_merge:
                # Among merges of equal rank, the leftmost is applied first.
                before, right = right_merge[0] + 1, right_merge[1]
            else:
                return True
        return False


class PrefixCounter:
    """Incremental token counter that consumes one character at a time.

    The state after a prefix is the tuple (count, kind, candidates, contraction): the token count, the kind of the
    current word, the possible starts of that word's last token, and the partial contraction, if any.
    A candidate is (current trie node, previous token, preceding token count).
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._specials = tuple(token["content"] for token in config["added_tokens"])
        self._merges = _MergeTree(config["model"])
        self._trie = {}
        word_suffix = config["model"]["end_of_word_suffix"]
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in self._merges.unreachable and token not in self._specials:
                node = [self._trie]
                for symbol in token.removesuffix(word_suffix):
                    node = node[0].setdefault(symbol, [{}, None, None])
                node[2 if token.endswith(word_suffix) else 1] = token_id
        memoize = lru_cache(_MAX_CACHE_ENTRIES)
        self._fits, self._classify, self._describe = map(
            memoize, (self._fits, self._classify, self._describe)
        )

    def _fits(self, before: int, token: int) -> bool:
        return before == _WORD_START or self._merges.fit(before, token)

    def _extend(self, candidates: list, symbols: str) -> tuple[int, list]:
        """Return the token count if the word ends after these byte symbols, and the candidates if it continues."""
        for symbol in symbols:
            next_candidates = []
            final_count = None
            continuation = None
            for node, prev_token, count in candidates:
                if (child := node.get(symbol)) is None:
                    continue
                children, inner_token, final_token = child
                if children:
                    next_candidates.append((children, prev_token, count))
                if (
                    continuation is None
                    and inner_token is not None
                    and self._fits(prev_token, inner_token)
                ):
                    continuation = self._trie, inner_token, count + 1
                if (
                    final_count is None
                    and final_token is not None
                    and self._fits(prev_token, final_token)
                ):
                    final_count = count + 1
            next_candidates.append(continuation)
            candidates = next_candidates
        return final_count, candidates

    def _classify(self, char: str) -> tuple[int, str]:
        """Return a normalized character's kind and byte symbols, using the tokenizer's own Unicode tables."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if not (pre_tokens := pre_tokenize(char)):
            return _DROPPED, ""
        if len(pre_tokenize(2 * char)) == 2:
            return _ALONE, pre_tokens[0][0]
        return _LETTER if len(pre_tokenize("a" + char)) == 1 else _SIGN, pre_tokens[0][
            0
        ]

    def _read(self, state: tuple, chars: str) -> tuple:
        """Return the state after consuming the given normalized characters."""
        count, word_kind, candidates, contraction = state
        for char in chars:
            kind, symbols = self._classify(char)
            if contraction:
                prefix = contraction[0] + char
                count_before = contraction[1]
                contraction = (
                    (prefix, count_before) if prefix in _CONTRACTION_STARTS else None
                )
                if prefix in _CONTRACTIONS:
                    count = count_before
                    kind = _ALONE
                    symbols = prefix
            if kind != word_kind or kind == _ALONE:
                candidates = [(self._trie, _WORD_START, count)]
                word_kind = kind
                if char == "'":
                    contraction = char, count
            if symbols:
                count, candidates = self._extend(candidates, symbols)
        return count, word_kind, candidates, contraction

    def _describe(self, char: str) -> tuple[str, bool, bool]:
        """Return (normalized form, can compose with preceding characters, can end a special token)."""
        # Combining marks compose, as do Hangul vowel and final consonant jamo.
        can_compose = (
            unicodedata.category(char).startswith("M") or "\u1160" <= char <= "\u11ff"
        )
        can_end_special = any(special.endswith(char) for special in self._specials)
        return (
            self._tokenizer.normalizer.normalize_str(char),
            can_compose,
            can_end_special,
        )

    def count_prefixes(self, texts: Iterable[str]) -> array:
        """Return the token count of every non-empty prefix of each text, concatenated in input order.

        State is reused for the prefix shared with the previous text, so sorted input is faster.
        """
        counts = array("i")
        prev_text = ""
        normalize = self._tokenizer.normalizer.normalize_str
        initial_state = 0, _DROPPED, None, None
        # One snapshot per character: (state after it, state before its cluster, cluster start, normalized cluster).
        snapshots = [(initial_state, initial_state, 0, "")]
        text_counts = []
        for text in texts:
            shared_length = min(
                len(commonprefix((prev_text, text))), _SHARED_CHARACTERS
            )
            del snapshots[shared_length + 1 :], text_counts[shared_length:]
            state, base_state, start, cluster = snapshots[-1]
            for pos, char in enumerate(text[shared_length:], shared_length):
                normalized, can_compose, can_end_special = self._describe(char)
                if can_end_special and text.endswith(self._specials, 0, pos + 1):
                    size = max(
                        len(special)
                        for special in self._specials
                        if text.endswith(special, 0, pos + 1)
                    )
                    state = base_state = (
                        (text_counts[pos - size] if pos >= size else 0) + 1,
                        _DROPPED,
                        None,
                        None,
                    )
                    start, cluster = pos + 1, ""
                elif can_compose:
                    prev_cluster = cluster
                    cluster = normalize(text[start : pos + 1])
                    is_extension = cluster.startswith(prev_cluster)
                    state = (
                        self._read(state, cluster[len(prev_cluster) :])
                        if is_extension
                        else self._read(base_state, cluster)
                    )
                else:
                    state, base_state, start, cluster = (
                        self._read(state, normalized),
                        state,
                        pos,
                        normalized,
                    )
                text_counts.append(state[0])
                if pos < _SHARED_CHARACTERS:
                    snapshots.append((state, base_state, start, cluster))
            counts.extend(text_counts)
            prev_text = text
        return counts
