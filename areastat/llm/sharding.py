"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Under a uniform permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution, so that matrix is sampled first. Each partition then permutes its rows and distributes
them according to its row of the matrix, and each shard permutes the rows it receives (Gustedt, "Randomized
permutations in a coarse grained parallel environment", 2003). All steps are Spark expressions and all randomness
comes from seeded hashes, so task retries are deterministic.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastat.llm.columns import count_at_most, index_range, let, uniform
from areastat.llm.frames import (
    nest_rows,
    is_crowded,
    assign_row_ids,
    materialise,
    unnest_rows,
)
from areastat.operators.joins import hint_join_by_size

ROWS_PER_PARTITION = 20_000

# Beyond this distance from the mean, the hypergeometric tail mass is negligible at double precision.
_TAIL_DEVIATIONS, _TAIL_MARGIN = 10, 30


def shuffle_into_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    seed: int = 0,
    partition_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot``. Shard sizes differ by at most one row, largest first.

    The result depends on the keys and the seed, not on the input layout or other columns, so duplicate texts, long
    texts and source skew have no effect. Rows with duplicate or null keys get distinct slots, with ties broken by
    row content. If a hot key would skew a partition, all rows are partitioned by a generated row id instead; the
    shuffle is still uniform, but then also depends on the input layout.

    Empty input produces empty output. Other columns are preserved unless their names collide with an output column.
    Each sort group is limited to roughly twice ``partition_rows`` rows, regardless of shard size.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_rows = rows.count()
    depth = max(math.ceil(n_rows / partition_rows) - 1, 0).bit_length()
    n_partitions = 1 << depth
    # Spread large shards across tasks: rows are assigned to random runs, and each run is permuted independently.
    runs_per_shard = math.ceil(n_partitions / n_shards)

    def seeded_hash(salt: str, *columns: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), *columns)

    def assign_partitions(
        keyed: DataFrame, key_col: str
    ) -> tuple[DataFrame, DataFrame]:
        partition = F.pmod(
            seeded_hash("partition", key_col), F.lit(n_partitions)
        ).alias("partition")
        partitioned = keyed.select(
            "row", partition, seeded_hash("leave", key_col).alias("draw")
        )
        return partitioned, materialise(
            partitioned.groupBy("partition").count(), "sizes"
        )

    def assign_destinations(positions: DataFrame) -> DataFrame:
        source_cols = [F.col(name).cast("int") for name in ("partition", "place")]
        run = F.col("shard") * runs_per_shard + F.pmod(
            seeded_hash("run", *source_cols), F.lit(runs_per_shard)
        )
        with_shard = positions.withColumn(
            "shard", count_at_most(F.col("bounds"), F.col("place"), 2 * n_shards) - 1
        )
        return with_shard.withColumns(
            {"run": run, "draw": seeded_hash("arrive", *source_cols)}
        )

    partitioned, sizes = assign_partitions(nest_rows(rows, key=F.col(key)), "key")
    if is_crowded(sizes, partition_rows):
        partitioned, sizes = assign_partitions(assign_row_ids(rows, "rows"), "number")
    quotas = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]
    matrix = materialise(communication_matrix(sizes, depth, quotas, seed), "matrix")

    # Destinations depend on position, not row content, so run lengths can be computed from the matrix alone.
    position = F.explode(index_range(F.element_at("bounds", -1).cast("int")))
    grouped_by_run = assign_destinations(
        _repartition_by_group(matrix, "partition", n_partitions).withColumn(
            "place", position
        )
    ).groupBy("shard", "run")
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    run_offsets = materialise(
        grouped_by_run.count().select("run", first_slot.alias("first_slot")), "runs"
    )

    # Break ties deterministically, or a retried task could swap two rows after one of their shards has been read.
    permuted = _permute_within_groups(
        partitioned, "partition", n_partitions, F.xxhash64(F.to_json("row"))
    )
    routed = assign_destinations(
        permuted.join(hint_join_by_size(matrix, n_partitions * n_shards), "partition")
    )
    sharded = (
        _permute_within_groups(
            routed.select("row", "shard", "run", "draw"),
            "run",
            n_shards * runs_per_shard,
        )
        .join(hint_join_by_size(run_offsets, n_shards * runs_per_shard), "run")
        .withColumn("slot", F.col("first_slot") + F.col("place"))
    )
    return unnest_rows(sharded, "shard", "slot")


def communication_matrix(
    sizes: DataFrame, depth: int, quotas: list[int], seed: int
) -> DataFrame:
    """Sample the number of rows each partition sends to each shard.

    ``sizes`` holds the row ``count`` of each ``partition`` below ``2 ** depth``, and ``quotas`` the size of each
    shard. In the result, a partition sends its rows ``bounds[s]:bounds[s + 1]`` to shard ``s``. The quotas are split
    recursively between the two halves of the partition range, with each level computed in parallel.
    """
    levels = (len(quotas) - 1).bit_length()
    padded_quotas = quotas + [0] * ((1 << levels) - len(quotas))
    bounds = F.lit([0, *accumulate(padded_quotas)]).cast("array<long>")
    nodes = sizes.sparkSession.range(1).select(
        F.col("id").alias("partition"), bounds.alias("bounds")
    )
    for height in reversed(range(depth)):
        left_size = F.expr(f"sum(if(getbit(partition, {height}) = 0, count, 0))").alias(
            "first_half"
        )
        left_sizes = sizes.groupBy(
            F.shiftright("partition", height + 1).alias("partition")
        ).agg(left_size)
        node_seed = F.xxhash64(F.lit(seed), F.lit(height), "partition")
        left_bounds = _sample_multivariate_hypergeometric(
            F.col("bounds"), F.col("first_half"), levels, node_seed
        )
        children = let(
            left_bounds,
            lambda left: F.array(
                left, F.zip_with("bounds", left, lambda total, sampled: total - sampled)
            ),
        )
        nodes = (
            nodes.join(left_sizes, "partition")
            .select("partition", F.posexplode(children).alias("side", "child"))
            .selectExpr("2 * partition + side AS partition", "child AS bounds")
        )
    return nodes


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``draws`` items, drawn from ``population`` without replacement, are among the ``successes``.

    Uses weighted reservoir sampling over the support: each value in turn replaces the current sample according to
    its share of the cumulative probability. This needs only ratios of consecutive probabilities, avoiding overflow.
    """
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    tail_cutoff = _TAIL_DEVIATIONS * F.sqrt(mean) + _TAIL_MARGIN
    lower_bound = F.greatest(
        F.floor(mean - tail_cutoff), draws + successes - population, F.lit(0)
    )
    upper_bound = F.least(F.ceil(mean + tail_cutoff), draws, successes)

    def update_sample(acc: Column, value: Column) -> Column:
        pmf_ratio = (
            (successes - value)
            / (value + 1)
            * (draws - value)
            / (population - successes - draws + value + 1)
        )
        next_weight = acc["share"] * pmf_ratio
        return F.struct(
            F.when(uniform(seed, value) < acc["share"], value)
            .otherwise(acc["value"])
            .alias("value"),
            (next_weight / (1 + next_weight)).alias("share"),
        )

    initial_state = F.struct(lower_bound.alias("value"), F.lit(1.0).alias("share"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_sample
    )["value"]


def _permute_within_groups(
    rows: DataFrame, group_col: str, n_groups: int, *tie_breakers: Column
) -> DataFrame:
    """Add ``place``, each row's zero-based position within its group when ordered by ``draw``."""
    window = Window.partitionBy(group_col).orderBy("draw", *tie_breakers)
    return _repartition_by_group(rows, group_col, n_groups).withColumn(
        "place", F.row_number().over(window) - 1
    )


def _repartition_by_group(rows: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Co-locate the rows of each group, assigning groups round-robin to balance them across tasks."""
    n_partitions = min(
        n_groups, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.withColumn(group_col, F.col(group_col).cast("int")).repartitionById(
        n_partitions, group_col
    )


def _sample_multivariate_hypergeometric(
    bounds: Column, draws: Column, levels: int, seed: Column
) -> Column:
    """Sample multivariate hypergeometric counts by bisecting the shards. ``bounds`` and the result are cumulative."""

    def bisect_intervals(sampled_bounds: Column, width: Column) -> Column:
        def insert_midpoint(low: Column, index: Column) -> Column:
            start = bounds[index * width]
            high = F.get(sampled_bounds, index + 1)
            population = bounds[index * width + width] - start
            left_size = bounds[index * width + F.shiftright(width, 1)] - start
            midpoint = low + sample_hypergeometric(
                population, left_size, high - low, F.xxhash64(seed, width, index)
            )
            return F.when(high.isNull(), F.array(low)).otherwise(F.array(low, midpoint))

        return F.flatten(F.transform(sampled_bounds, insert_midpoint))

    widths = F.lit([1 << level for level in range(levels, 0, -1)]).cast("array<int>")
    return F.aggregate(widths, F.array(F.lit(0).cast("long"), draws), bisect_intervals)
