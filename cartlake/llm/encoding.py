"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from cartlake.llm.arrays import (
    make_byte_class,
    from_bytes,
    in_class,
    map_text_stream,
    lengths_to_offsets,
    get_text_buffers,
)
from cartlake.llm.segments import RaggedArray, map_segments

ID_BYTES = 4

_SPACE = make_byte_class(b" \t\n\r")
_VISIBLE = make_byte_class(range(0x21, 0x7F))
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_VISIBLE_LEAD_BYTE = make_byte_class(range(0xC3, 0xE0))
_LETTER = make_byte_class(byte for byte in range(128) if chr(byte).isalpha())
_PUNCTUATION = make_byte_class(b".,;:!?")
_SEGMENTS_PER_CALL = 256


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits, regardless of context.

    These are whitespace after a visible character and punctuation after a letter.
    """
    after_visible, after_letter = np.zeros((2, len(data)), bool)
    after_visible[1:] = in_class(data[:-1], _VISIBLE)
    after_visible[2:] |= in_class(data[:-2], _VISIBLE_LEAD_BYTE)
    after_letter[1:] = in_class(data[:-1], _LETTER)
    return after_visible & in_class(data, _SPACE) | after_letter & in_class(
        data, _PUNCTUATION
    )


class ByteLevelEncoder:
    """Produces the same ids as ``tokenizers``, but encodes each distinct word only once per pool of texts."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "the tokenizer must be byte-level, with no normalizer and no added space"
            )
        if not pre_tokenizer.get("use_regex", True) or any(
            self._spans_a_cut(token) for token in added_tokens
        ):
            raise ValueError(
                "the tokenizer must split at words, and its added tokens must be single words"
            )
        self._definition = definition
        self._tokenizer = None
        self._token_bytes = None

    @staticmethod
    def _spans_a_cut(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_safe_splits(content).any()
        )

    def _load(self) -> None:
        # Disable parallelism: a task has one core, and each tokenizer thread would keep its own cache and heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int32)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def _encode_segments(self, segments: pa.Array) -> RaggedArray:
        """Return the concatenated token ids of all segments and the offset of each segment.

        Call overhead exceeds the cost of encoding a word, so segments that meet at a safe split are encoded together.
        """
        data, bounds = get_text_buffers(segments)
        is_run_boundary = ~np.append(_find_safe_splits(data), False)[bounds]
        is_run_boundary[::_SEGMENTS_PER_CALL] = True
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(list(runs), add_special_tokens=False)
            for runs in batched(
                from_bytes(data, bounds[is_run_boundary]).to_pylist(), 64
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)

    def encode(self, chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids for each chunk of texts, packed as little-endian unsigned 32-bit integers."""
        if self._tokenizer is None:
            self._load()
        for ids, offsets in map_segments(
            chunks, _find_safe_splits, self._encode_segments
        ):
            buffers = [
                None,
                pa.py_buffer((ID_BYTES * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def token_ids(tokenizer_path: str) -> Column:
    """Encode the ``text`` column as ids of ``ID_BYTES`` little-endian bytes each. Only the driver reads the file."""
    encoder = ByteLevelEncoder(Path(tokenizer_path).read_text("utf-8"))
    return map_text_stream(encoder.encode, pa.binary())
