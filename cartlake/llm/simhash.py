"""Group near-duplicates by 64-bit SimHash fingerprint, using Golay-code keys for exact Hamming-distance search.

Text is lowercased (A to Z only) and split on ASCII whitespace. A fingerprint bit is 1 if it is set in the XXH64
hashes of more than half of the text's shingles, including duplicates. A text shorter than a shingle is treated as
one shingle. A text with no words has fingerprint 0 and is linked like any other.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    explode,
    lit,
    try_add,
    xxhash64,
)
from xxhash import xxh64_digest

from cartlake.llm.arrays import to_list_array, map_texts
from cartlake.llm.buckets import link_bucket_members
from cartlake.llm.corpus import (
    document_key,
    hint_shuffle_hash,
    to_keyed_rows,
    checkpoint_to_storage,
    from_keyed_rows,
)
from cartlake.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from cartlake.operators.graphs import connected_components, replace_with_component_roots
from cartlake.operators.joins import lookup
from cartlake.operators.ranking import first_row_per_key

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**14


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text. Using bytes limits ``lower`` and ``split`` to ASCII letters and whitespace."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(0, np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return docs.select(
        document_key(), map_texts(fingerprint_batch, pa.int64()).alias("fingerprint")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, block_size: int = 1024
) -> DataFrame:
    """Return edges (a, b) between all distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first, so each has at most as many neighbors as there are ways to flip up to
    ``max_distance`` bits. An edge is emitted once for every bucket key its endpoints share.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def compute_bucket_keys(values: pa.Array) -> pa.Array:
        return to_list_array(*compute_fuzzy_keys(values.to_numpy(), max_distance))

    def verify_candidates(
        rows: pa.Table, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        values = rows["node"].to_numpy()
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        left, gap = np.arange(len(values)), 1
        while len(left := left[left + gap < tile_end[left]]):
            matches = left[
                np.bitwise_count((values[left] ^ values[left + gap]).view(np.uint64))
                <= max_distance
            ]
            if len(matches):
                yield values[matches], values[matches + gap]
            gap += 1

    nodes = checkpoint_to_storage(
        fingerprints.select(col("fingerprint").alias("node")).dropna().distinct()
    )
    bucket = explode(arrow_udf(compute_bucket_keys, "array<long>")("node"))
    members = nodes.select("node", bucket.alias("bucket"), lit(False).alias("settled"))
    return link_bucket_members(members, verify_candidates, block_size)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``group`` (the smallest fingerprint in its component)."""
    fingerprints = checkpoint_to_storage(_fingerprint_documents(docs, shingle_words))
    component_roots = connected_components(
        link_fingerprints(fingerprints, max_distance)
    )
    return replace_with_component_roots(
        fingerprints.withColumn("group", col("fingerprint")), "group", component_roots
    )


def find_simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are null. Null text is treated
    as empty. Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "group"
    )
    components = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(groups, components, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest id, with nulls ordered last.

    Ties are broken by content hashes.
    """
    order_by = [asc_nulls_last("key.doc_id"), "key.version"]
    retained_keys = checkpoint_to_storage(
        first_row_per_key(
            _group_near_duplicates(docs, shingle_words, max_distance),
            ["group"],
            order_by,
        ).select("key")
    )
    # Match the nullable fields of the checkpointed key. A cast in the join would shuffle the texts again.
    keyed_rows = to_keyed_rows(docs).withColumn(
        "key", col("key").withField("version", try_add("key.version", lit(0)))
    )
    unique_rows = first_row_per_key(
        keyed_rows, ["key"], [xxhash64(col("row").dropFields("text").cast("string"))]
    )
    return from_keyed_rows(unique_rows.join(hint_shuffle_hash(retained_keys), "key"))
