"""NumPy views of Arrow string batches, for vectorized processing without per-word Python loops."""

import gc
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cartlake.functions.base import ColumnOrName
from cartlake.llm.corpus import limit_arrow_batch_size, to_valid_text

CHUNK_BYTES = 2**20

# SplitMix64 constants.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_class(members: Iterable[int]) -> bytes:
    """Build a byte lookup table for ``in_class``."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


_NOT_SPACE = make_byte_class(set(range(256)) - set(string.whitespace.encode()))
_NOT_PUNCTUATION = make_byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's data buffer and offsets (the start of each string, then the total length)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32
    )
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a data buffer and offsets. Inverse of ``get_text_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over (start, end) row ranges of about ``chunk_bytes`` each, without splitting any text."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def _iter_chunks(batches: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    for batch in batches:
        for start, end in iter_chunk_bounds(get_text_buffers(batch)[1], chunk_bytes):
            yield batch[start:end]


def _apply_text_udf(
    func: Callable, return_type: pa.DataType, text: ColumnOrName
) -> Column:
    limit_arrow_batch_size()
    # Mark the UDF nondeterministic, or Catalyst would duplicate it in every filter on its result.
    return arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()(
        to_valid_text(text)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: ColumnOrName = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in small chunks of rows. Multiple such columns share one Python worker."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(func, _iter_chunks([batch], chunk_bytes)), return_type
        ).combine_chunks()

    return _apply_text_udf(process_batch, return_type, text)


def map_text_stream(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: pa.DataType
) -> Column:
    """Like ``map_texts``, but ``func`` receives an iterator over all of a task's chunks and may buffer them."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(_iter_chunks(batches, CHUNK_BYTES))
        # Python workers are reused and would otherwise retain the task's peak memory.
        gc.collect()
        pa.default_memory_pool().release_unused()

    return _apply_text_udf(process_batches, return_type, "text")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each sliding window of ``ngram_size`` hashes into one n-gram hash."""
    combined = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        combined *= _GOLDEN
        combined += hashes[shift : shift + len(combined)]
    return mix64(combined)


class WordSpans(NamedTuple):
    """Tokenized texts as byte spans of ``data``. Text ``i`` contains words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_blocks)
        offset = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        tail = (
            uint64_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(tail + offset.astype(np.uint64) * _GOLDEN))
        return hashes


def _split_words(texts: pa.Array, word_byte_class: bytes) -> WordSpans:
    data, offsets = get_text_buffers(texts)
    in_word = in_class(data, word_byte_class)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return WordSpans(
        data, starts, ends + 1 - starts, np.searchsorted(starts, offsets), offsets
    )


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Tokenize on ASCII whitespace."""
    return _split_words(texts, _NOT_SPACE)


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Tokenize into lowercase runs of Unicode letters and digits, preserving code point positions."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    return _split_words(pc.utf8_lower(cleaned), _NOT_PUNCTUATION)
