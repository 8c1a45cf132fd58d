import numpy as np
import pytest
from pyspark.sql import functions as F

from areastat.operators import joins
from areastat.operators.quantiles import GROUP_LIMIT, Quantile, exact_quantiles
from areastat.operators.reshape import create_small_dataframe
from areastat.workspace import materialize
from tests.support.results import get_physical_plan
from tests.support.tables import collect_by_key

FRACTIONS = (0.0, 0.1, 0.5, 0.999, 1.0)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "spread": rng.normal(size=60_000).tolist(),
        "mostly_one_value": [*[5.0] * 9_000, *rng.exponential(10, size=4_000).tolist()],
        "two_halves": [-1e9] * 2_000 + [1e9] * 2_000,
        "mostly_null": [None] * 3_000 + [1.0, 2.0, 4.0, 10.0],
        "all_null": [None] * 3_000,
        "lone": [7.0],
    }


@pytest.fixture(scope="module")
def frame(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return materialize(
        create_small_dataframe(spark, rows, "key string, value double").repartition(5)
    )


@pytest.mark.parametrize(
    ("group_limit", "broadcast_rows"),
    [(10**9, 10), (GROUP_LIMIT, 10), (500, 10), (500, 0)],
)
def test_quantiles_are_exact_for_every_execution_strategy(
    monkeypatch, frame, groups, group_limit, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    quantiles = {
        f"q{index}": Quantile("value", fraction)
        for index, fraction in enumerate(FRACTIONS)
    }
    actual = collect_by_key(
        exact_quantiles(
            frame,
            ["key"],
            quantiles,
            F.count("*").alias("rows"),
            group_limit=group_limit,
        ),
        "key",
    )
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected = (
            pytest.approx(np.quantile(non_null, FRACTIONS), rel=1e-12)
            if non_null
            else [None] * len(FRACTIONS)
        )
        assert [actual[key][name] for name in quantiles] == expected
        assert actual[key].rows == len(values)


def test_skewed_group_is_excluded_from_sort_even_below_group_limit(frame):
    medians_df = exact_quantiles(frame, ["key"], {"median": Quantile("value")})
    assert "LeftAnti" in get_physical_plan(medians_df)


@pytest.mark.parametrize("group_limit", [GROUP_LIMIT, 10])
def test_distinct_rows_option_ignores_duplicates(spark, group_limit):
    df = create_small_dataframe(
        spark,
        [("a", 1, 1.0)] * 50 + [("a", 2, 3.0), ("a", 3, 3.0)],
        "key string, id int, value double",
    )
    medians_df = exact_quantiles(
        df,
        ["key"],
        {"median": Quantile("value")},
        distinct_rows=True,
        group_limit=group_limit,
    )
    assert medians_df.first().median == 3.0
