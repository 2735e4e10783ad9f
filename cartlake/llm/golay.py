"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's indices are the codewords
that it and its 23 neighbors decode to: six if it is at distance 3 from its codeword, otherwise one. Two words at
distance 2 or less are both within distance 1 of a common word, so they share an index.
"""

from itertools import combinations

import numpy as np

from cartlake.llm.arrays import lengths_to_offsets

MAX_DISTANCE = 5

_WORD_BITS, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# Bit offset and width of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word into each of its codewords, padded to six with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    coset_leaders = np.array(errors)[np.argsort(_compute_syndromes(np.array(errors)))]
    masks = 1 << np.arange(_WORD_BITS)
    table = np.full((len(coset_leaders), 6), -1)
    for row, flips in zip(
        table,
        (
            masks ^ coset_leaders[_compute_syndromes(coset_leaders[:, None] ^ masks)]
        ).tolist(),
    ):
        row[: len(set(flips))] = sorted(set(flips))
    return table


_CORRECTION_TABLE = _build_correction_table()


def get_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit codeword indices of each 23-bit word, padded to six with -1."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)


def compute_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys and per-fingerprint offsets. Fingerprints within ``max_distance`` share a key.

    Each key combines one segment with the next. If at most 2 bits differ, some segment is identical, so the key is
    the raw segment plus an index of the next: about 16 keys of 33 bits. If at most 5 differ, two segments differ by
    at most 2 bits each, so the key uses an index of both: about 85 keys of 24 bits.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [get_codeword_indices(segment) for segment in segments]
    tables = []
    for segment_id, segment in enumerate(segments):
        current_part = (segment[:, None] if max_distance <= 2 else indices[segment_id])[
            :, :, None
        ]
        next_part = indices[(segment_id + 1) % len(segments)][:, None, :]
        keys = np.where(
            (current_part < 0) | (next_part < 0),
            -1,
            (current_part << 12 | next_part) << 2 | segment_id,
        )
        tables.append(keys.reshape(len(fingerprints), -1))
    keys = np.hstack(tables)
    return keys[keys >= 0], lengths_to_offsets((keys >= 0).sum(1))
