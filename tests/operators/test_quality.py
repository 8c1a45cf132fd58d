import pytest

from areastat.operators import quality
from areastat.operators.reshape import complete_grid, create_small_dataframe
from areastat.operators.sampling_design import weighted_median
from tests.support.tables import collect_by_key


@pytest.fixture
def rows(spark):
    return create_small_dataframe(
        spark,
        [(1, "a", 5), (2, "a", None), (3, "b", -1), (4, "a", 5)],
        "id int, key string, amount int",
    )


def test_drop_incomplete_rows_reports_counts_before_and_after(rows):
    result = quality.drop_incomplete_rows(rows, ["key", "amount"])
    assert (result.before, result.after, result.frame.count()) == (4, 3, 3)


def test_null_rule_result_counts_as_violation(rows):
    counts = quality.count_violations(
        rows, ["key"], {"not_positive": "amount > 0"}
    ).first()
    assert counts.asDict() == dict(rows=4, repeated_key=2, not_positive=2)


def test_row_can_violate_multiple_rules(rows):
    violations_df = quality.find_violations(
        rows, ["id"], {"negative": "amount < 0", "late": "id > 2"}
    )
    assert sorted(violations_df.collect()) == [
        (3, "late"),
        (3, "negative"),
        (4, "late"),
    ]


def test_find_duplicates_returns_all_but_first_row_per_key(rows):
    assert sorted(
        row.id for row in quality.find_duplicates(rows, ["key"], "id").collect()
    ) == [2, 4]


def test_compare_rows_counts_duplicates_and_is_null_safe(rows):
    left_df = rows.drop("id")
    assert quality.compare_rows(left_df, left_df).first() == (4, 4, 0)
    assert quality.compare_rows(
        left_df, left_df.distinct().replace("b", "c")
    ).first() == (4, 3, 3)


def test_complete_grid_fills_missing_combinations_with_zero(spark):
    counts_df = create_small_dataframe(
        spark, [("a", "x", 2), ("b", "y", 3)], "key string, axis string, n bigint"
    )
    grid_df = complete_grid(counts_df, ["key"], {"axis": ["x", "y"]})
    assert sorted(grid_df.collect()) == [
        ("a", "x", 2),
        ("a", "y", 0),
        ("b", "x", 0),
        ("b", "y", 3),
    ]


def test_weighted_median_is_first_value_to_reach_half_of_total_weight(spark):
    weighted_ages = {
        "exactly_half": [(20.0, 0.1), (30.0, 0.2), (40.0, 0.3), (None, 9.0)],
        "heavy_tail": [(20.0, 1.0), (30.0, 1.0), (80.0, 2.5)],
        "unknown": [(None, 1.0)],
    }
    rows = [(key, *pair) for key, pairs in weighted_ages.items() for pair in pairs]
    medians_df = weighted_median(
        create_small_dataframe(spark, rows, "key string, age double, weight double"),
        ["key"],
        "age",
        "median",
    )
    assert {
        key: row.median for key, row in collect_by_key(medians_df, "key").items()
    } == {"exactly_half": 30, "heavy_tail": 80}
