"""Connected components of an edge list, each labelled with its minimum node id.

Each task first contracts its local subgraph, processing a bounded number of edges at a time. The remaining graph is
resolved by alternating large-star and small-star operations (Kiveris et al., "Connected components in MapReduce and
beyond", 2014). This converges in a logarithmic number of iterations, even on long chains, and never collects a
node's adjacency list.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.llm.frames import materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    edge_list: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` for each node in an edge list of two integer columns, ignoring self-loops."""
    endpoints = [edge_list[0].cast("long"), edge_list[1].cast("long")]
    edges = edge_list.where(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialise(edges, "links")

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= task_links:
                yield _contract_local_components(buffer)
                buffer = []
        if buffer:
            yield _contract_local_components(buffer)

    num_partitions = max(1, math.ceil(edges.count() / task_links))
    edges = materialise(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema),
        "stars",
    )
    while not _has_converged(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("id", "component").union(edges.select("low", "low").distinct())


def _contract_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the edges in ``batches`` with one edge from each non-root node to its local component's minimum."""
    table = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([table["high"].to_numpy(), table["low"].to_numpy()]),
        return_inverse=True,
    )
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    non_root_mask = root != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[non_root_mask], "low": nodes[root[non_root_mask]]}
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node that points to a smaller node has another edge."""
    endpoints = edges.selectExpr(
        "inline(array(named_struct('node', high, 'points', true), (low AS node, false AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return materialise(
        joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct(), "stars"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = edges.join(_find_min_neighbours(edges), "high")
    return materialise(
        joined.selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        ).distinct(),
        "stars",
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), "neighbours"
    )
