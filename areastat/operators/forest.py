"""Train many weighted random forests together, each holding out different groups of the same dataset.

Each tree uses a bootstrap sample of all training rows and evaluates every split of every feature, with no depth limit.
Rows with identical feature vectors always share a node, so rows are sampled in blocks, once for all forests, and
only their sums per tree, feature vector and group are shuffled to the tasks that fit the trees.

If even the distinct feature vectors do not fit in one task, splits are found by distributed aggregation, one level
at a time across all trees and forests, until a subtree can be fitted in one task (Panda et al., "PLANET", 2009).
Both strategies choose the same splits, so data size affects the execution plan but not the model.

The feature vectors to predict are routed down the trees with the training rows and count towards node size.
Trees are therefore never stored, collected or broadcast; Spark only averages the leaf predictions.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import Scalar, literal, recode, sums
from areastat.operators.joins import hint_join_by_size
from areastat.operators.ordered import RunningAggregate, with_running_aggregates
from areastat.operators.reshape import (
    create_small_dataframe,
    repartition_by_hash,
    union_all,
)
from areastat.operators.subtrees import (
    BLOCK_PREDICTIONS_SCHEMA,
    POISSON_THRESHOLDS,
    MODULUS,
    SAMPLES_SCHEMA,
    MIN_SPLIT_CONTRAST,
    sample_block,
    fit_predict_subtree,
    fit_predict_trees,
)
from areastat.workspace import materialize

HeldOutGroups = Mapping[Scalar, Collection[Scalar]]

_NODE_KEYS = ["forest", "tree", "node"]
_SUMS = ("rows", "weight", "total")
_ROWS_PER_BLOCK = 50_000
# A cell is a feature vector within one group or forest. This many cells use about as much task memory as one row.
_CELLS_PER_ROW = 8


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``rows_per_task`` limits task memory and does not affect predictions."""

    trees: int = 300
    min_rows_per_leaf: int = 20
    seed: int = 7
    rows_per_task: int = 1_000_000


@dataclass(frozen=True)
class RandomForests:
    """Forests that regress ``target`` on ``features``. Rows must be weighted, non-null and unique by ``row_key``."""

    rows: DataFrame
    features: Sequence[str]
    target: str
    row_key: str
    settings: ForestSettings = ForestSettings()

    def predict(
        self, df: DataFrame, group_col: str, held_out: HeldOutGroups, output_col: str
    ) -> DataFrame:
        """Add each row's prediction from the forest named in its ``forest`` column. Reads ``df`` twice.

        ``group_col`` must have low cardinality, such as states or folds; ``held_out`` maps each forest to the groups
        excluded from its training data. The prediction is null if any feature is null or no training rows remain.
        """
        feature_exprs = [f"double({feature})" for feature in self.features]
        array_expr = f"array({', '.join(feature_exprs)})"
        vector_expr = f"{array_expr} AS features"
        # Forests and groups are ordinal-encoded. The last group contains the rows that are never held out.
        forest_keys = list(held_out)
        groups = sorted(
            {value for excluded in held_out.values() for value in excluded}, key=str
        )
        train_mask = np.array(
            [
                [*(value not in held_out[key] for value in groups), True]
                for key in forest_keys
            ]
        )
        train_df = materialize(
            self._training(vector_expr, _ordinal_encode(group_col, groups))
        )
        forest_stats = _training_stats(train_df, train_mask).collect()
        if not forest_stats:
            return df.withColumn(output_col, F.expr("double(NULL)"))

        distinct_features = (
            df.select("forest", *self.features)
            .dropna(subset=list(self.features))
            .distinct()
        )
        queries = distinct_features.selectExpr(
            f"{_ordinal_encode('forest', forest_keys)} AS forest", vector_expr
        )
        # Skip bootstrapping when there are too few rows for two leaves: every tree predicts the training mean.
        means = {
            row.forest: row.mean
            for row in forest_stats
            if row.rows < 2 * self.settings.min_rows_per_leaf
        }
        partials = []
        if means:
            mean_queries = queries.where(F.col("forest").isin(*means))
            partials.append(
                mean_queries.withColumns(
                    {"trees": F.lit(1), "total": recode("forest", means)}
                )
            )
        if sampled_forests := [
            row.forest for row in forest_stats if row.forest not in means
        ]:
            queries = materialize(queries.where(F.col("forest").isin(sampled_forests)))
            partials.append(
                _partial_predictions(train_df, queries, train_mask, self.settings)
            )
        min_target, max_target = (
            recode("forest", {row.forest: row[bound] for row in forest_stats})
            for bound in ("lowest", "highest")
        )
        mean = F.least(
            F.greatest(F.expr("round(sum(total) / sum(trees), 10)"), min_target),
            max_target,
        )
        by_forest_index = (
            union_all(partials)
            .groupBy("forest", "features")
            .agg(mean.alias(output_col))
        )
        predictions = materialize(
            by_forest_index.withColumn(
                "forest", recode("forest", dict(enumerate(forest_keys)))
            )
        )
        lookup = predictions.withColumnsRenamed(
            {"forest": "_forest", "features": "_features"}
        )
        # Spark sorts by a hash and scalars much faster than by arrays. The join keys are not aliased because the
        # optimizer would rewrite the hash for every combination of aliases, doubling the work with each feature.
        join_conditions = [
            f"xxhash64({array_expr}) = xxhash64(_features)",
            *(f"{expr} = _features[{i}]" for i, expr in enumerate(feature_exprs)),
        ]
        joined = df.join(
            lookup, F.expr(" AND ".join([*join_conditions, "forest = _forest"])), "left"
        )
        return joined.select(*df.columns, output_col)

    def _training(self, vector_expr: str, group_expr: str) -> DataFrame:
        """Return the training rows with the per-row hashes (``dice``) that seed bootstrap sampling."""
        seed_hashes = ", ".join(
            f"pmod(xxhash64({self.row_key}, {self.settings.seed}, {i}), {MODULUS})"
            for i in range(3)
        )
        return self.rows.selectExpr(
            f"{group_expr} AS group",
            vector_expr,
            "double(weight) AS weight",
            f"double({self.target}) AS target",
            f"array({seed_hashes}) AS dice",
        ).where("target IS NOT NULL")


def _ordinal_encode(column: str, values: Sequence[Scalar]) -> str:
    """Return SQL for the zero-based index of a column's value in ``values``. Other values map to ``len(values)``."""
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {index}" for index, value in enumerate(values)
    )
    return f"CASE {column} {when_clauses} ELSE {len(values)} END" if values else "0"


def _replicate_per_forest(frame: DataFrame, learns: np.ndarray) -> DataFrame:
    """Replicate each row for every ``forest`` that trains on its group, per the forest-by-group mask ``learns``."""
    forest_groups = create_small_dataframe(
        frame.sparkSession, np.argwhere(learns).tolist(), "forest int, group int"
    )
    return frame.join(F.broadcast(forest_groups), "group").drop("group")


def _training_stats(train_df: DataFrame, learns: np.ndarray) -> DataFrame:
    """Return the row count and the target's min, max and weighted mean for each forest with training rows."""
    group_aggs = (
        "min(target) AS low",
        "max(target) AS high",
        "sum(weight) AS weight",
        "sum(weight * target) AS total",
    )
    group_stats = train_df.groupBy("group").agg(
        F.expr("count(*) AS rows"), *map(F.expr, group_aggs)
    )
    forest_aggs = (
        "min(low) AS lowest",
        "max(high) AS highest",
        "try_divide(sum(total), sum(weight)) AS mean",
    )
    return (
        _replicate_per_forest(group_stats, learns)
        .groupBy("forest")
        .agg(*sums("rows"), *map(F.expr, forest_aggs))
    )


def _partial_predictions(
    train_df: DataFrame, asked: DataFrame, learns: np.ndarray, settings: ForestSettings
) -> DataFrame:
    """Return partial tree counts (``trees``) and prediction sums (``total``) per forest and feature vector."""
    entries = train_df.unionByName(asked, allowMissingColumns=True)
    cell_counts = entries.groupBy(
        F.expr("xxhash64(features) AS pattern"), "group", "forest"
    ).count()
    sizes = materialize(
        cell_counts.groupBy("pattern").agg(
            F.expr("count(*) AS cells"), F.expr("sum(count) AS rows")
        )
    )
    num_vectors, num_cells, num_rows = sizes.selectExpr(
        "count(*)", "sum(cells)", "sum(rows)"
    ).first()
    if not num_vectors:
        return asked.selectExpr("*", "0L AS trees", "0D AS total")
    if max(num_vectors, num_cells / _CELLS_PER_ROW) > settings.rows_per_task:
        return _partial_predictions_by_node(
            _replicate_per_forest(train_df, learns).unionByName(
                asked, allowMissingColumns=True
            ),
            settings,
        )

    # Co-locate identical feature vectors in one block. Salt skewed vectors across several using the row hashes.
    block_rows = min(_ROWS_PER_BLOCK, settings.rows_per_task)
    num_blocks = math.ceil(num_rows / block_rows)
    skewed = sizes.where(f"rows > {block_rows}").selectExpr(
        "pattern", f"ceil(rows / {block_rows}) AS shares"
    )
    salted = train_df.withColumn("pattern", F.xxhash64("features")).join(
        hint_join_by_size(skewed, num_blocks), "pattern", "left"
    )
    base_block = f"pmod(xxhash64(features), {num_blocks})"
    train_blocks = salted.selectExpr(
        *train_df.columns,
        f"int(({base_block} + coalesce(dice[0] % shares, 0)) % {num_blocks}) AS block",
    )
    asked = asked.selectExpr("*", f"int({base_block}) AS block").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY block ORDER BY forest, features) - 1 AS position",
    )

    # Round the task count up to a multiple of the core count so no core is idle in the last wave.
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    trees_per_task = _CELLS_PER_ROW * settings.rows_per_task // num_cells
    num_tasks = min(
        settings.trees,
        num_cores * math.ceil(settings.trees / trees_per_task / num_cores),
    )
    in_blocks = train_blocks.unionByName(
        asked, allowMissingColumns=True
    ).repartitionById(num_blocks, "block")
    partials = _votes_by_tree(in_blocks, num_tasks, learns, settings).repartitionById(
        num_blocks, "block"
    )
    return (
        partials.selectExpr(
            "block", "posexplode(arrays_zip(trees, total)) AS (position, vote)"
        )
        .select("block", "position", "vote.*")
        .groupBy("block", "position")
        .agg(*sums("trees", "total"))
        .join(asked.hint("merge"), ["block", "position"])
        .select("forest", "features", "trees", "total")
    )


def _needed(entries: DataFrame, learns: np.ndarray) -> DataFrame:
    """Keep the feature vectors to predict and the training rows used by at least one forest."""
    return entries.where(
        F.isnull("group")
        | F.col("group").isin(np.flatnonzero(learns.any(axis=0)).tolist())
    )


def _votes_by_tree(
    in_blocks: DataFrame, tasks: int, learns: np.ndarray, settings: ForestSettings
) -> DataFrame:
    """Return partial predictions per task and block. Each task fits the same subset of trees for every forest."""
    trees_by_task = [range(task, settings.trees, tasks) for task in range(tasks)]
    min_leaf_rows = settings.min_rows_per_leaf

    def bootstrap_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from sample_block(pa.Table.from_batches(batches), trees_by_task)

    def fit_predict(samples: pa.Table) -> pa.Table:
        return fit_predict_trees(
            samples,
            len(trees_by_task[samples["task"][0].as_py()]),
            learns,
            min_leaf_rows,
        )

    samples_df = (
        _needed(in_blocks, learns)
        .groupBy("block")
        .applyInArrow(bootstrap_block, SAMPLES_SCHEMA)
    )
    return (
        samples_df.repartitionById(tasks, "task")
        .groupBy("task")
        .applyInArrow(fit_predict, BLOCK_PREDICTIONS_SCHEMA)
    )


def _partial_predictions_by_node(
    entries: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Return partial predictions for trees too large for one task, from per-forest training and query rows."""
    nodes = entries.selectExpr(
        "*", f"explode(sequence(0, {settings.trees - 1})) AS tree", "0L AS node"
    )
    (small_nodes, leaf_predictions), min_leaf_rows = (
        _split_large_nodes(nodes, settings),
        settings.min_rows_per_leaf,
    )
    subtree_predictions = (
        repartition_by_hash(union_all(small_nodes), *_NODE_KEYS)
        .groupBy(*_NODE_KEYS)
        .applyInArrow(
            lambda node: fit_predict_subtree(node, min_leaf_rows),
            entries.selectExpr(
                "forest", "features", "0L AS trees", "0D AS total"
            ).schema.toNullable(),
        )
    )
    return union_all([subtree_predictions, *leaf_predictions])


def _split_large_nodes(
    nodes: DataFrame, settings: ForestSettings
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split oversized nodes. Return the rows of nodes that fit in a task and the predictions of leaves that do not."""
    sample_hash = (
        f"((dice[0] * tree + dice[1]) % {MODULUS} * tree + dice[2]) % {MODULUS}"
    )
    draw_count = " + ".join(
        f"int({sample_hash} >= {threshold})" for threshold in POISSON_THRESHOLDS
    )
    nodes = nodes.selectExpr("*", f"{draw_count} AS draws").where(
        "target IS NULL OR draws > 0"
    )
    small_nodes, leaf_predictions = [], []
    while True:
        large_nodes = materialize(
            nodes.groupBy(*_NODE_KEYS)
            .count()
            .where(f"count > {settings.rows_per_task}")
        )
        if not (num_large := large_nodes.count()):
            return [*small_nodes, nodes], leaf_predictions
        small_nodes.append(
            nodes.join(hint_join_by_size(large_nodes, num_large), _NODE_KEYS, "anti")
        )
        splits = _find_best_splits(
            nodes.join(hint_join_by_size(large_nodes, num_large), _NODE_KEYS, "semi"),
            settings.min_rows_per_leaf,
        )
        routed = nodes.join(hint_join_by_size(splits, num_large), _NODE_KEYS)
        leaf_queries = routed.where("feature IS NULL AND target IS NULL")
        leaf_predictions.append(
            leaf_queries.selectExpr(
                "forest", "features", "1L AS trees", "mean AS total"
            )
        )
        child_id = F.expr("xxhash64(node, features[feature] > threshold)")
        nodes = materialize(
            routed.where("feature IS NOT NULL")
            .withColumn("node", child_id)
            .select(*nodes.columns)
        )


def _find_best_splits(nodes: DataFrame, min_leaf_rows: int) -> DataFrame:
    """Return each node's ``mean`` and the ``feature`` and ``threshold`` that most reduce its squared error, if any."""
    value_stats = (
        nodes.where("target IS NOT NULL")
        .selectExpr(
            *_NODE_KEYS,
            "1 AS rows",
            "draws * weight AS weight",
            "draws * weight * target AS total",
            "posexplode(features) AS (feature, value)",
        )
        .groupBy(*_NODE_KEYS, "feature", "value")
        .agg(*sums(*_SUMS))
    )
    running_sums = {f"left_{name}": RunningAggregate("sum", name) for name in _SUMS}
    left_stats = materialize(
        with_running_aggregates(
            value_stats, [*_NODE_KEYS, "feature"], ["value"], running_sums
        )
    )
    totals = materialize(
        left_stats.where("feature = 0").groupBy(*_NODE_KEYS).agg(*sums(*_SUMS))
    )
    contrast = "(left_total / left_weight - try_divide(total - left_total, weight - left_weight))"
    # Cast to single precision so rounding differences from summation order do not break ties between splits.
    gain = (
        f"float(pow({contrast}, 2) * left_weight / weight * (1 - left_weight / weight))"
    )
    best_splits = (
        left_stats.drop(*_SUMS)
        .join(totals, _NODE_KEYS)
        .where(f"least(left_rows, rows - left_rows) >= {min_leaf_rows}")
        .where(f"abs({contrast}) > {MIN_SPLIT_CONTRAST} * abs(total / weight)")
        .groupBy(*_NODE_KEYS)
        .agg(F.expr(f"min(struct(-{gain}, feature, value AS below)) AS best"))
    )
    thresholds = (
        left_stats.join(
            materialize(best_splits.select(*_NODE_KEYS, "best.feature", "best.below")),
            [*_NODE_KEYS, "feature"],
        )
        .where("value > below")
        .groupBy(*_NODE_KEYS, "feature")
        .agg(
            F.expr(
                "min(IF((below + value) / 2 < value, (below + value) / 2, below)) AS threshold"
            )
        )
    )
    return materialize(
        totals.selectExpr(*_NODE_KEYS, "total / weight AS mean").join(
            thresholds, _NODE_KEYS, "left"
        )
    )
