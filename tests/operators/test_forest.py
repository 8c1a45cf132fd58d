from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from areastat.operators import forest as operator
from areastat.operators import subtrees
from areastat.operators.forest import RandomForests, ForestSettings
from areastat.operators.reshape import create_small_dataframe
from areastat.workspace import materialize

SMALL_FOREST_SETTINGS = ForestSettings(trees=30)


@pytest.fixture(scope="module")
def rows(spark):
    """Training data with a nonlinear target: about 10 where ``a`` and ``b`` are high. Group 2 is offset by 1000."""
    features_df = spark.range(6000).selectExpr(
        "id",
        "int(id % 3) AS part",
        *(f"double(pmod(hash(id, '{name}'), 6)) AS {name}" for name in ("a", "b", "c")),
    )
    target_expr = (
        "IF(a > 2 AND b > 2, 10, 0) + pmod(hash(id), 100) / 100 + IF(part = 2, 1000, 0)"
    )
    return features_df.selectExpr("*", "1D AS weight", f"{target_expr} AS y")


def predict(train_df, cases, holdout_groups, settings=SMALL_FOREST_SETTINGS):
    indexed_cases = [(index, *case) for index, case in enumerate(cases)]
    cases_df = create_small_dataframe(
        train_df.sparkSession,
        indexed_cases,
        "n int, forest int, a double, b double, c double",
    )
    predictions_df = RandomForests(
        train_df, ["a", "b", "c"], "y", "id", settings
    ).predict(cases_df, "part", holdout_groups, "y")
    return [row.y for row in sorted(predictions_df.collect())]


def test_each_forest_learns_interaction_from_its_training_groups_only(rows):
    cases = [
        (0, 5.0, 5.0, 0.0),
        (0, 2.6, 2.6, 9.0),
        (0, 2.4, 5.0, 0.0),
        (1, 5.0, 5.0, 0.0),
    ]
    null_prediction_cases = [(0, None, 5.0, 0.0), (2, 5.0, 5.0, 0.0)]
    predictions = predict(
        rows, cases + null_prediction_cases, {0: {2}, 1: {0, 1}, 2: {0, 1, 2}}
    )
    assert predictions[:4] == pytest.approx([10.5, 10.5, 0.5, 1010.5], abs=0.3)
    assert predictions[4:] == [None, None]


def test_forest_explains_nearly_all_variance(rows):
    grid = list(product(map(float, range(6)), repeat=3))
    expected = np.array([10.5 if a > 2 and b > 2 else 0.5 for a, b, _ in grid])
    errors = predict(rows, [(0, *features) for features in grid], {0: {2}}) - expected
    assert np.mean(errors**2) < 0.01 * expected.var()


def test_predictions_are_independent_of_row_order_and_holdout_targets(rows):
    cases = [(0, float(a), float(b), 1.0) for a in range(6) for b in range(6)]
    modified_df = rows.repartition(7, F.xxhash64("id")).withColumn(
        "y", F.expr("IF(part = 2, -y, y)")
    )
    assert predict(rows, cases, {0: {2}}) == predict(modified_df, cases, {0: {2}})


def test_predicts_weighted_mean_when_too_few_rows_to_split(rows):
    small_df = rows.where("id < 39").withColumns(
        {"weight": F.expr("IF(id = 0, 62D, 1D)"), "y": F.expr("IF(id = 0, 100D, 0D)")}
    )
    assert predict(
        small_df, [(0, 0.0, 0.0, 0.0), (0, 5.0, 5.0, 5.0)], {0: {9}}
    ) == pytest.approx([62, 62])


def test_small_group_gets_its_own_leaf_in_large_dataset(spark):
    train_df = spark.range(60_200).selectExpr(
        "id",
        "0 AS part",
        "double(id < 200) AS a",
        "double(id % 7) AS b",
        "double(id % 11) AS c",
        "1D AS weight",
        "IF(id < 200, 60D, 5D) AS y",
    )
    assert predict(
        train_df, [(0, 1.0, 3.0, 3.0), (0, 0.0, 3.0, 3.0)], {0: {9}}, ForestSettings()
    ) == [60, 5]


def test_every_feature_value_is_a_split_candidate(rows):
    step_df = rows.withColumns(
        {"a": F.expr("double(id div 20)"), "y": F.expr("IF(id div 20 > 137, 1D, 0D)")}
    )
    assert predict(step_df, [(0, 137.0, 0.0, 0.0), (0, 138.0, 0.0, 0.0)], {0: {9}}) == [
        0,
        1,
    ]


def test_splits_are_unchanged_when_nodes_exceed_task_limit(rows):
    """Half the rows have identical features, so they end up in a leaf that itself exceeds the task limit."""
    skewed_df = rows.withColumns(
        {name: F.expr(f"IF(id % 2 = 0, 9D, {name})") for name in "abcy"}
    )
    cases = [
        (forest, float(a), float(b), 9.0)
        for forest in (0, 1)
        for a in (0, 2.5, 4, 9)
        for b in (1, 5, 9)
    ]
    holdout_groups = {0: {2}, 1: {1, 2}}
    base_settings = ForestSettings(trees=3)
    distributed_predictions = predict(
        skewed_df, cases, holdout_groups, replace(base_settings, rows_per_task=1000)
    )
    assert distributed_predictions == pytest.approx(
        predict(skewed_df, cases, holdout_groups, base_settings), abs=1e-9
    )


def test_low_cardinality_data_is_sampled_once_in_small_blocks(rows, monkeypatch):
    """The row count is twelve times the task limit, and half the rows have identical features."""
    captured_dfs = []
    original_votes_by_tree = operator._votes_by_tree
    monkeypatch.setattr(
        operator,
        "_votes_by_tree",
        lambda *args: captured_dfs.append(args[0]) or original_votes_by_tree(*args),
    )
    monkeypatch.setattr(
        operator,
        "_split_large_nodes",
        lambda *_: pytest.fail("Rows were copied for every tree."),
    )
    skewed_df = rows.withColumns(
        {name: F.expr(f"IF(id % 2 = 0, 9D, {name})") for name in "abcy"}
    )
    cases = [(forest, value, value, value) for forest in (0, 1) for value in (5.0, 9.0)]
    predictions = predict(
        skewed_df,
        cases,
        {0: {2}, 1: {1, 2}},
        replace(SMALL_FOREST_SETTINGS, rows_per_task=500),
    )
    assert predictions == pytest.approx([10.5, 9, 10.5, 9], abs=0.3)
    block_sizes = [
        row["count"]
        for row in captured_dfs[0]
        .where("target IS NOT NULL")
        .groupBy("block")
        .count()
        .collect()
    ]
    assert sum(block_sizes) == 6000 and max(block_sizes) <= 1000


def test_splits_are_unchanged_when_distinct_feature_vectors_exceed_task_limit(rows):
    """Half the rows end up in one leaf that exceeds the task limit, and the rest have distinct feature vectors."""
    high_cardinality_df = rows.withColumn("c", F.expr("id / 1000"))
    skewed_df = high_cardinality_df.withColumns(
        {name: F.expr(f"IF(id % 2 = 0, 9D, {name})") for name in "abcy"}
    )
    cases = [
        (forest, float(a), float(b), 9.0)
        for forest in (0, 1)
        for a in (0, 2.5, 4, 9)
        for b in (1, 5, 9)
    ]
    holdout_groups = {0: {2}, 1: {1, 2}}
    base_settings = ForestSettings(trees=3)
    distributed_predictions = predict(
        skewed_df, cases, holdout_groups, replace(base_settings, rows_per_task=1000)
    )
    assert distributed_predictions == pytest.approx(
        predict(skewed_df, cases, holdout_groups, base_settings), abs=1e-9
    )


def predict_tree_brute_force(features, counts, sums, case, min_leaf_rows):
    """Return one tree's prediction, using an exhaustive split search at each node on the decision path."""
    splits = []
    for feature, column in enumerate(features.T):
        for low, high in pairwise(np.unique(column)):
            child_masks = (column <= low, column > low)
            if min(counts[mask].sum() for mask in child_masks) >= min_leaf_rows:
                score = sum(
                    sums[mask].sum().imag ** 2 / sums[mask].sum().real
                    for mask in child_masks
                )
                splits.append((-score, feature, (low + high) / 2))
    if not splits:
        return sums.sum().imag / sums.sum().real
    _, feature, threshold = min(splits)
    mask = (features[:, feature] > threshold) == (case[feature] > threshold)
    return predict_tree_brute_force(
        features[mask], counts[mask], sums[mask], case, min_leaf_rows
    )


@pytest.mark.parametrize("lookup_bins", [0, 10**6])
def test_trees_match_brute_force_split_search(monkeypatch, lookup_bins):
    monkeypatch.setattr(subtrees, "_LOOKUP_BINS", lookup_bins)
    rng = np.random.default_rng(5)
    cardinalities = np.array([2, 5, 12, 40])
    features = rng.integers(0, cardinalities, (300, 4)).astype(float)
    cases = rng.random((15, 4)) * cardinalities
    counts = rng.integers(0, 4, (2, 300), dtype=np.int32)
    sums = (
        counts
        * rng.uniform(1, 9, counts.shape)
        * (1 + 1j * rng.normal(features[:, 1], 3, counts.shape))
    )
    trees = [
        (features[n > 0], n[n > 0], tree_sums[n > 0])
        for n, tree_sums in zip(counts, sums, strict=True)
    ]
    expected = [
        sum(predict_tree_brute_force(*tree, case, 5) for tree in trees)
        for case in cases
    ]
    assert subtrees._FeaturePools(features, 5).predict(
        counts, sums, cases
    ) == pytest.approx(expected, abs=1e-9)


def count_plan_constraints(plan):
    """Return the number of optimizer constraints on each node of a logical plan."""
    children = plan.children()
    descendant_counts = (
        count
        for i in range(children.size())
        for count in count_plan_constraints(children.apply(i))
    )
    return [plan.constraints().size(), *descendant_counts]


def test_plan_constraints_do_not_grow_exponentially_with_features(spark):
    features = [f"x{i}" for i in range(9)]
    feature_exprs = (
        f"double(pmod(hash(id, '{name}'), 2)) AS {name}" for name in features
    )
    df = spark.range(400).selectExpr(
        "id", "0 AS part", "0 AS forest", "1D AS weight", *feature_exprs
    )
    df = materialize(df.withColumn("y", F.expr("10 * x8")))
    predictions_df = RandomForests(
        df, features, "y", "id", ForestSettings(trees=2)
    ).predict(df, "part", {0: {9}}, "found")
    assert max(
        count_plan_constraints(predictions_df._jdf.queryExecution().optimizedPlan())
    ) < 10 * len(features)
    assert [row.found - row.y for row in predictions_df.collect()] == [0] * 400


def test_rows_held_out_from_all_forests_are_not_sampled(rows, monkeypatch):
    captured_dfs = []
    original_needed = operator._needed
    monkeypatch.setattr(
        operator,
        "_needed",
        lambda *args: captured_dfs.append(original_needed(*args)) or captured_dfs[-1],
    )
    predictions = predict(
        rows, [(0, 5.0, 5.0, 0.0), (1, 5.0, 5.0, 0.0)], {0: {2}, 1: {1, 2}}
    )
    assert predictions == pytest.approx([10.5, 10.5], abs=0.3)
    assert captured_dfs[0].where("target IS NOT NULL").count() == 4000


@pytest.mark.parametrize("tree", [0, 1, 299, 10**6])
def test_row_is_sampled_once_per_poisson_threshold_its_hash_reaches(tree):
    hash_coeffs = [
        *np.random.default_rng(3).integers(0, subtrees.MODULUS, (500, 3)).tolist(),
        [subtrees.MODULUS - 1] * 3,
    ]
    table = pa.table(
        {
            "dice": hash_coeffs,
            "weight": [2.0] * len(hash_coeffs),
            "target": [3.0] * len(hash_coeffs),
        }
    )
    row_hashes = [
        (a * tree**2 + b * tree + c) % subtrees.MODULUS for a, b, c in hash_coeffs
    ]
    draws = [
        sum(row_hash >= threshold for threshold in subtrees.POISSON_THRESHOLDS)
        for row_hash in row_hashes
    ]
    counts, sums = subtrees._Bootstrap(table, np.arange(len(hash_coeffs))).draw(tree)
    assert counts.tolist() == [min(n, 1) for n in draws] and sums.tolist() == [
        n * (2 + 6j) for n in draws
    ]


def test_large_nodes_use_feature_bundles_without_changing_splits(monkeypatch):
    rng = np.random.default_rng(8)
    cardinalities = np.array([2, 2, 300, 2, 3, 2, 9, 4, 20])
    features = rng.integers(0, cardinalities, (8000, len(cardinalities))).astype(float)
    counts = rng.integers(0, 4, (2, len(features)), dtype=np.int32)
    sums = (
        counts
        * rng.uniform(1, 9, counts.shape)
        * (1 + 1j * rng.normal(features @ (3 / cardinalities), 1, counts.shape))
    )
    pools = subtrees._FeaturePools(features, 20)
    node_counts = []
    original_by_bundle = pools._by_bundle
    monkeypatch.setattr(
        pools,
        "_by_bundle",
        lambda *args: node_counts.append(len(set(args[0])))
        or original_by_bundle(*args),
    )
    bundled_predictions = pools.predict(counts, sums, features)
    assert len(pools._bundles) == 3 and node_counts[:6] == [2, 2, 4, 8, 16, 32]
    monkeypatch.setattr(subtrees, "_COMBINATIONS_PER_POOL", 0)
    assert (
        bundled_predictions.tolist() == pools.predict(counts, sums, features).tolist()
    )


def test_shared_training_sums_are_unaffected_by_holdout_groups():
    """Group 0 is so large that adding and then subtracting it would lose all other groups to rounding."""
    values = np.array([1e30, *range(1, 7)])
    groups = {
        group_id: [np.array([1]), np.array([value])]
        for group_id, value in enumerate(values)
    }
    training_mask = ~np.eye(len(values), dtype=bool)
    training_sums = dict(
        subtrees._iter_forest_training_sums(
            list(groups), training_mask, groups, [np.zeros((1, 2))]
        )
    )
    assert [training_sums[forest][0].tolist() for forest in groups] == [
        [[0, 21]],
        *[[[0, 1e30]]] * 6,
    ]
