"""Connected components for graphs of arbitrary size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cartlake.operators.joins import lookup
from cartlake.session import materialize


def _local_component_roots(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Map each node to the smallest node it is connected to within any single chunk of edges."""

    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in (0, 1) for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        parent = np.arange(len(nodes))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
        return pa.record_batch([nodes, nodes.take(parent)], names=["node", "leader"])

    def find_roots_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= links_per_task:
                yield find_roots(chunk)
                chunk = []
        if chunk:
            yield find_roots(chunk)

    candidate_roots = edges.mapInArrow(
        find_roots_per_chunk, edges.toDF("node", "leader").schema
    )
    return candidate_roots.groupBy("node").agg(F.min("leader").alias("leader"))


def replace_with_component_roots(
    df: DataFrame, column: str, roots: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component root, leaving unmatched nodes unchanged."""
    joined_df = lookup(df, roots.toDF(column, "_next"), [column])
    return joined_df.withColumn(column, coalesce("_next", column)).select(df.columns)


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with ``leader``, the smallest node in its component.

    Each iteration contracts every node into its local component root and keeps only the edges between
    different roots. With hashed node IDs, each iteration removes a constant fraction of the nodes, so even
    a long chain converges in a logarithmic number of iterations. Edges are partitioned by both endpoints
    and never grouped by node, so high-degree nodes do not cause skew.
    """
    levels = []
    edges = materialize(edges.select("a", "b").distinct())
    while not edges.isEmpty():
        roots = materialize(_local_component_roots(edges, links_per_task))
        levels.append(roots)
        contracted = replace_with_component_roots(
            replace_with_component_roots(edges.filter("a != b"), "a", roots), "b", roots
        )
        edges = materialize(
            contracted.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    components = levels.pop() if levels else edges.toDF("node", "leader")
    while levels:
        components = materialize(
            replace_with_component_roots(levels.pop(), "leader", components)
        )
    return components
