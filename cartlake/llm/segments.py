"""Encode each distinct text segment once and reassemble the results per text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from cartlake.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
)

# A larger pool deduplicates more segments. Memory usage is about three times the pool size.
POOL_BYTES = 32 * 2**20

# Variable-length lists as (flattened values, start offsets followed by the total length).
RaggedArray = tuple[np.ndarray, np.ndarray]


def map_segments(
    chunks: Iterable[pa.Array],
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.Array], RaggedArray],
) -> Iterator[RaggedArray]:
    """Yield a ragged array per chunk, holding the concatenated ``encode`` output for each text's segments.

    ``find_boundaries`` returns a mask of the bytes before which a text can be split into independent segments.
    """
    pool, segment_offsets = [], []
    for texts in chunks:
        data, starts = get_text_buffers(texts)
        is_boundary = np.append(find_boundaries(data), True)
        is_boundary[starts] = True
        bounds = np.flatnonzero(is_boundary)
        pool.append(from_bytes(data, bounds))
        segment_offsets.append(np.searchsorted(bounds, starts))
        if sum(part.nbytes for part in (*pool, *segment_offsets)) >= POOL_BYTES:
            yield from _encode_pool(pool, segment_offsets, encode)
            pool, segment_offsets = [], []
    if pool:
        yield from _encode_pool(pool, segment_offsets, encode)


def _encode_pool(
    pool: list[pa.Array],
    segment_offsets: list[np.ndarray],
    encode: Callable[[pa.Array], RaggedArray],
) -> Iterator[RaggedArray]:
    dict_encoded = pa.chunked_array(pool).dictionary_encode().combine_chunks()
    (values, offsets), remaining = (
        encode(dict_encoded.dictionary),
        dict_encoded.indices.to_numpy(),
    )
    for chunk_offsets in segment_offsets:
        indices, remaining = np.split(remaining, chunk_offsets[-1:])
        lengths = offsets[indices + 1] - offsets[indices]
        yield values[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(
            lengths
        )[chunk_offsets]
