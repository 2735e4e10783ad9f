"""Pairwise comparison within hash buckets, with tiling to handle skewed bucket sizes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)

from cartlake.llm.corpus import checkpoint_to_storage

_TILE_KEYS = ("bucket", "low", "high")

CompareFn = Callable[[pa.Table, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split large buckets into blocks, and replicate each member to one tile per block it must be compared with."""
    bucket_sizes = members.groupBy("bucket").agg(
        ceil(count_if(~col("settled")) / block_size).cast("int").alias("open_blocks"),
        ceil(count_if("settled") / block_size).cast("int").alias("settled_blocks"),
        count("*").alias("size"),
    )
    large_buckets = checkpoint_to_storage(
        bucket_sizes.filter(col("size") > block_size).drop("size")
    )
    block = expr(
        "CASE WHEN open_blocks IS NULL THEN 0"
        " WHEN settled THEN open_blocks + pmod(hash(node), settled_blocks) ELSE pmod(hash(node), open_blocks) END"
    )
    n_partner_blocks = expr("coalesce(open_blocks + if(settled, 0, settled_blocks), 1)")
    return (
        members.join(large_buckets, "bucket", "left")
        .filter(n_partner_blocks > 0)
        .withColumns(
            {"block": block, "partner": explode(sequence(lit(0), n_partner_blocks - 1))}
        )
        .selectExpr(
            *members.columns,
            "least(block, partner) AS low",
            "greatest(block, partner) AS high"
        )
    )


def link_bucket_members(
    members: DataFrame, compare: CompareFn, block_size: int
) -> DataFrame:
    """Return the edges (a, b) that ``compare`` finds within each bucket.

    ``members`` has the columns ``bucket`` and ``node`` (long), ``settled``, and any that ``compare`` needs. Every
    pair of members in a bucket shares a tile, unless both are ``settled``, meaning they are already connected.
    A tile holds at most about two blocks of ``block_size`` rows. ``compare`` receives a table of complete tiles and
    their offsets (the start of each tile, then the total row count), and yields pairs of node arrays.
    """

    def find_edges(rows: pa.Table, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        for endpoints in compare(rows, offsets):
            yield pa.record_batch(
                [pa.array(nodes, pa.int64()) for nodes in endpoints], names=["a", "b"]
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*buffered_batches, batch])
            key_changed = np.any(
                [np.diff(rows[name].to_numpy()) != 0 for name in _TILE_KEYS], axis=0
            )
            tile_starts = np.flatnonzero(np.append(True, key_changed))
            yield from find_edges(rows[: tile_starts[-1]], tile_starts)
            buffered_batches = rows[tile_starts[-1] :].to_batches()
        if buffered_batches:
            rows = pa.Table.from_batches(buffered_batches)
            yield from find_edges(rows, np.array([0, len(rows)]))

    tiles = (
        _assign_tiles(members, block_size)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return tiles.mapInArrow(process_partition, "a long, b long")
