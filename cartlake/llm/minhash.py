"""MinHash signatures and near-duplicate clustering using LSH banding with exact Jaccard verification.

A text is represented as a set of shingles: n-grams of lowercased words, split on ASCII whitespace. A text shorter
than a shingle forms a single shingle, so all texts without words match. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from cartlake.functions.base import ColumnOrName
from cartlake.llm.arrays import (
    iter_chunk_bounds,
    map_texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_ngrams,
    split_on_whitespace,
    get_text_buffers,
)
from cartlake.llm.buckets import link_bucket_members
from cartlake.llm.corpus import (
    content_digest,
    checkpoint_to_storage,
    stores_only_its_result,
    to_valid_text,
)
from cartlake.operators.graphs import connected_components, replace_with_component_roots
from cartlake.operators.joins import lookup

_VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """A MinHash signature scheme. With the defaults, 1 in 300,000 pairs with similarity 0.8 shares no band."""

    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    seed: int = 1

    @property
    def permutations(self) -> int:
        return self.bands * self.rows_per_band

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes, including duplicates, and the offset of each text."""
        words = split_on_whitespace(pc.utf8_lower(texts))
        counts = np.diff(words.first)
        starts = words.first + self.shingle_words * np.arange(len(words.first))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = words.hashes()
        sizes = np.maximum(counts - self.shingle_words + 1, 1)
        return hash_ngrams(padded, self.shingle_words)[
            concat_ranges(starts[:-1], sizes)
        ], lengths_to_offsets(sizes)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for start, end in iter_chunk_bounds(get_text_buffers(texts)[1]):
            hashes, offsets = self.shingles(texts[start:end])
            for sorted_hashes in map(np.sort, np.split(hashes, offsets[1:-1])):
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's minimum shingle hash under each permutation ``a * x + b`` modulo 2^32, with ``a`` odd."""
        hashes, offsets = self.shingles(texts)
        shingles = (hashes >> np.uint64(32)).astype(np.uint32)
        coefficients = mix64(
            mix64(np.full(1, self.seed, np.uint64))
            + np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        )
        signatures = np.empty((len(texts), self.permutations), "<u4")
        permuted = np.empty_like(shingles)
        for column, (a, b) in zip(
            signatures.T, coefficients.astype(np.uint32).reshape(-1, 2)
        ):
            np.multiply(shingles, a | 1, out=permuted)
            permuted += b
            column[:] = np.minimum.reduceat(permuted, offsets[:-1])
        return pa.array(map(bytes, signatures), pa.binary())


def compute_signature(
    text: ColumnOrName = "text", scheme: MinHash = MinHash()
) -> Column:
    """Compute the MinHash signature, with four bytes per permutation. Identical texts have identical signatures."""
    return map_texts(scheme.sign, pa.binary(), text, chunk_bytes=2**19)


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity as the fraction of permutations on which two signatures match."""
    starts = sequence(lit(1), octet_length(left), lit(_VALUE_BYTES))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, _VALUE_BYTES)
        == substring(right, pos, _VALUE_BYTES),
    )
    return _VALUE_BYTES * size(matches) / octet_length(left)


def _compute_band_keys(scheme: MinHash) -> Column:
    band_bytes = scheme.rows_per_band * _VALUE_BYTES
    return transform(
        sequence(lit(0), lit(scheme.bands - 1)),
        lambda band: xxhash64(
            band, substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, scheme: MinHash, threshold: float
) -> DataFrame:
    """Return the candidate pairs (a, b) whose exact Jaccard similarity is at least ``threshold``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = []
            for left, right in zip(
                scheme.shingle_sets(batch["left"]), scheme.shingle_sets(batch["right"])
            ):
                intersection_size = len(np.intersect1d(left, right, assume_unique=True))
                is_similar.append(
                    intersection_size / (len(left) + len(right) - intersection_size)
                    >= threshold
                )
            yield batch.select(["a", "b"]).filter(is_similar)

    pairs_with_texts = pairs.join(texts.toDF("b", "right"), "b").join(
        texts.toDF("a", "left"), "a"
    )
    return pairs_with_texts.mapInArrow(verify, "a long, b long")


def _link_across_clusters(
    members: DataFrame, scheme: MinHash, threshold: float, block_size: int
) -> DataFrame:
    """Return edges between clusters (``leader``) with similar members in a bucket, ignoring same-cluster pairs."""

    def find_tile_edges(
        texts: pa.Array, leaders: np.ndarray, in_largest_cluster: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        shingle_sets = list(scheme.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        for member in np.flatnonzero(~in_largest_cluster):
            if (leaders == leaders[0]).all():
                return
            has_shingle = np.zeros(len(unique_shingles), np.int32)
            has_shingle[shingle_ids[offsets[member] : offsets[member + 1]]] = 1
            intersections = np.add.reduceat(has_shingle[shingle_ids], offsets[:-1])
            matched_leaders = np.unique(
                leaders[
                    intersections / (sizes + sizes[member] - intersections) >= threshold
                ]
            )
            yield from ((matched_leaders[0], leader) for leader in matched_leaders[1:])
            leaders = np.where(
                np.isin(leaders, matched_leaders), matched_leaders[0], leaders
            )

    def find_edges(
        rows: pa.Table, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        leaders = rows["leader"].to_numpy()
        in_largest_cluster = rows["settled"].to_numpy()
        edges = [
            edge
            for tile in (
                slice(*tile_bounds) for tile_bounds in pairwise(bounds.tolist())
            )
            for edge in find_tile_edges(
                rows["text"][tile].combine_chunks(),
                leaders[tile],
                in_largest_cluster[tile],
            )
        ]
        yield tuple(np.array(edges, np.int64).reshape(-1, 2).T)

    return link_bucket_members(members, find_edges, block_size)


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple clusters. ``settled`` flags those in the bucket's largest cluster."""
    multi_cluster_buckets = (
        members.groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(max_by("leader", "count").alias("largest"), count("*").alias("classes"))
        .filter("classes > 1")
    )
    return members.join(
        checkpoint_to_storage(multi_cluster_buckets), "bucket"
    ).selectExpr("bucket", "node", "leader", "leader = largest AS settled")


@stores_only_its_result
def _index_distinct_texts(docs: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each distinct text's ``digest``, ``first_id``, ``node`` id and ``buckets``.

    ``buckets`` lists the LSH buckets shared with other texts, each with its smallest node id.
    """
    signatures = docs.select(
        "doc_id",
        content_digest().alias("digest"),
        compute_signature("text", scheme).alias("signature"),
    )
    distinct_texts = checkpoint_to_storage(
        signatures.select("doc_id", "digest", _compute_band_keys(scheme).alias("bands"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), any_value("bands").alias("bands"))
        .withColumn("node", monotonically_increasing_id())
    )
    bucket_members = distinct_texts.select("node", explode("bands").alias("bucket"))
    bucket_stats = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    candidates = bucket_members.join(
        checkpoint_to_storage(bucket_stats.filter("size > 1").drop("size")), "bucket"
    )
    buckets = candidates.groupBy("node").agg(
        collect_list(struct("bucket", "first")).alias("buckets")
    )
    return distinct_texts.drop("bands").join(buckets, "node", "left")


def _assign_cluster_leaders(
    docs: DataFrame,
    text_index: DataFrame,
    scheme: MinHash,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return the cluster ``leader`` for each ``digest`` that shares a band with another.

    Comparing each bucket member to the bucket's first node clusters groups of near duplicates in linear time. The
    remaining pairs are compared only in buckets that still contain multiple clusters, so no connection is missed.
    """
    candidates = text_index.filter("buckets IS NOT NULL").select("digest", "node")
    texts = checkpoint_to_storage(
        docs.select(content_digest().alias("digest"), to_valid_text().alias("text"))
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "text")
    )

    non_first_members = text_index.select("node", inline("buckets")).filter(
        "node != first"
    )
    pairs = checkpoint_to_storage(
        non_first_members.selectExpr("first AS a", "node AS b").distinct()
    )
    clusters = connected_components(_verify_pairs(pairs, texts, scheme, threshold))
    unresolved = checkpoint_to_storage(
        _filter_multi_cluster_buckets(
            replace_with_component_roots(
                non_first_members.withColumn("leader", col("node")), "leader", clusters
            )
        )
    )
    merged_clusters = connected_components(
        _link_across_clusters(
            unresolved.join(texts, "node"), scheme, threshold, block_size
        )
    )
    return replace_with_component_roots(
        replace_with_component_roots(
            candidates.toDF("digest", "leader"), "leader", clusters
        ),
        "leader",
        merged_clusters,
    )


@stores_only_its_result
def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    scheme: MinHash = MinHash(),
    block_size: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two documents are connected if they share a band and their exact Jaccard similarity is at least ``threshold``.
    Exact duplicates are collapsed before the band join. ``class_id`` is null only if all ids in the cluster are null.
    Null and empty texts form one cluster. Duplicate rows are each reported, other columns are ignored, and empty
    input returns no rows.
    """
    text_index = _index_distinct_texts(docs, scheme)
    texts = checkpoint_to_storage(
        text_index.join(
            _assign_cluster_leaders(docs, text_index, scheme, threshold, block_size),
            "digest",
            "left",
        ).select("digest", "first_id", coalesce("leader", "node").alias("leader"))
    )
    clusters = lookup(
        texts,
        texts.groupBy("leader").agg(F.min("first_id").alias("class_id")),
        ["leader"],
    )
    members = docs.select("doc_id", content_digest().alias("digest"))
    return lookup(members, clusters.select("digest", "class_id"), ["digest"]).drop(
        "digest"
    )
