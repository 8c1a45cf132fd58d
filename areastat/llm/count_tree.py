"""R-trees over set count vectors, stored as DataFrames and self-joined level by level.

Each set is mapped to a point by hashing its elements into groups and counting the elements per group. The
intersection size of two sets is at most the sum of their element-wise minima, and the same bound holds for the upper
corners of two bounding boxes (Zhang et al., "A transformation-based framework for KNN set similarity search", 2020).

There is one tree per ``bucket``. Each node is a row with a bounded array of entries, so a tree of any size can be
distributed across tasks. An entry describes either a point or the bounding box of a subtree:

* ``counts`` is the upper corner and ``size`` is the minimum set size;
* ``reach`` is the maximum size of a set that could match any of its points;
* ``low`` and ``high`` are its component id range, used to prune pairs of boxes within the same known component.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.llm.frames import to_list_array, materialise
from areastat.llm.words import sizes_to_group_ids
from areastat.operators.ordered import with_row_number

GROUPS = 64
FAN_OUT = 16


def count_vector(hashes: Column, num_groups: int = GROUPS) -> Column:
    """Return the vector of per-group counts for a set of 64-bit hashes."""

    def count_by_group(sets: pa.Array) -> pa.Array:
        flat_indices = (
            sizes_to_group_ids(sets.value_lengths().to_numpy()) * num_groups
            + sets.flatten().to_numpy() % num_groups
        )
        counts = np.bincount(flat_indices, minlength=len(sets) * num_groups).astype(
            np.int32
        )
        return to_list_array(np.arange(len(sets) + 1) * num_groups, counts)

    return F.arrow_udf(count_by_group, "array<int>")(hashes)


def find_candidate_pairs(
    points: DataFrame,
    percent: int,
    max_probes: int | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return id pairs ``first < second`` that share a bucket but not a component and may be ``percent`` similar.

    ``points`` must have ``bucket``, ``members`` (the bucket size), ``id``, ``size``, ``reach``, ``counts`` and
    ``component`` (null if unassigned). ``max_probes`` limits how many points per bucket search for matches,
    prioritising those with no component and the largest ``reach``.
    """
    pairs = None
    for level, nodes in reversed(list(enumerate(_build_trees(points, fan_out)))):
        # Pair each root with itself, then add the candidate pairs from the level above.
        node_pairs = nodes.where("is_root").selectExpr(
            "bucket", "entries AS firsts", "entries AS seconds"
        )
        if pairs is not None:
            non_root_nodes = nodes.where("NOT is_root").select(
                "bucket", "place", "entries"
            )
            for side in ("first", "second"):
                pairs = pairs.join(
                    non_root_nodes.toDF("bucket", side, f"{side}s"), ["bucket", side]
                )
            node_pairs = node_pairs.union(pairs.select(*node_pairs.columns))
        has_probe = (
            "true"
            if max_probes is None
            else f"entry.place * {fan_out**level} < {max_probes}"
        )
        probe_entries = F.expr(f"filter(firsts, entry -> {has_probe})")
        candidates = _candidate_entry_pairs(
            probe_entries, F.col("seconds"), percent, "place" if level else "id"
        )
        pairs = node_pairs.select("bucket", F.inline(candidates)).hint("merge")
    return pairs.selectExpr(
        "least(first, second) AS first", "greatest(first, second) AS second"
    ).distinct()


def _build_trees(points: DataFrame, fan_out: int) -> list[DataFrame]:
    """Bulk-load the trees from sorted points and return one DataFrame of nodes per level, leaves first."""
    entries = with_row_number(
        points, ["bucket"], ["component", F.desc("reach"), "id"], "number"
    ).selectExpr(
        "*",
        "number - 1 AS place",
        "coalesce(component, id) AS low",
        "coalesce(component, id) AS high",
    )
    max_bucket_size = points.agg(F.max("members")).first()[0] or 0
    levels = []
    for height in count(1):
        nodes = (
            entries.selectExpr(
                "bucket",
                "members",
                "struct(place, id, size, reach, low, high, counts) AS entry",
            )
            .groupBy("bucket", "members", F.expr(f"entry.place div {fan_out} AS place"))
            .agg(F.collect_list("entry").alias("entries"))
        )
        levels.append(
            materialise(
                nodes.withColumn("is_root", F.col("members") <= fan_out**height),
                "nodes",
            )
        )
        if max_bucket_size <= fan_out**height:
            break
        entries = (
            levels[-1]
            .where("NOT is_root")
            .selectExpr(
                "bucket",
                "members",
                "place",
                "bigint(NULL) AS id",
                "array_min(entries.size) AS size",
                "array_max(entries.reach) AS reach",
                "array_min(entries.low) AS low",
                "array_max(entries.high) AS high",
                "reduce(entries.counts, entries[0].counts, (a, b) -> zip_with(a, b, (x, y) -> greatest(x, y))) AS counts",
            )
        )
    return levels


def _candidate_entry_pairs(
    left_entries: Column, right_entries: Column, percent: int, id_field: str
) -> Column:
    """Return the pairs of entries from two nodes that pass all pruning bounds, identified by ``id_field``."""

    def is_candidate_pair(a: Column, b: Column) -> Column:
        minima = F.zip_with(a["counts"], b["counts"], lambda x, y: F.least(x, y))
        max_overlap = F.aggregate(minima, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return (
            (a["place"] <= b["place"])
            & (F.least(a["low"], b["low"]) < F.greatest(a["high"], b["high"]))
            & (a["size"] <= b["reach"])
            & (b["size"] <= a["reach"])
            & ((100 + percent) * max_overlap >= percent * (a["size"] + b["size"]))
        )

    def pair_with_candidates(a: Column) -> Column:
        candidates = F.filter(right_entries, lambda b: is_candidate_pair(a, b))
        return F.transform(
            candidates,
            lambda b: F.struct(a[id_field].alias("first"), b[id_field].alias("second")),
        )

    return F.flatten(F.transform(left_entries, pair_with_candidates))
