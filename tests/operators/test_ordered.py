import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from areastat.operators.ordered import (
    RunningAggregate,
    places,
    top_n_per_group,
    with_row_number,
    with_running_aggregates,
)
from tests.support.compare import assert_same_rows
from tests.support.results import get_physical_plan, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    """Skewed data: half the rows share one key, a quarter have a null key, and some amounts are null."""
    return spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 4 = 1 THEN NULL ELSE id % 37 END AS key",
        "IF(id % 11 = 0 OR id > 3000, NULL, pmod(hash(id), 50)) AS amount",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(rows, keys):
    aggregates = {
        "total": RunningAggregate("sum", "amount"),
        "least": RunningAggregate("min", "amount"),
        "number": RunningAggregate("sum", "1"),
    }
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected_df = rows.withColumns(
        {
            name: F.expr(f"{agg.function}({agg.value})").over(window)
            for name, agg in aggregates.items()
        }
    )
    assert_same_rows(
        with_running_aggregates(rows, keys, [F.desc("id")], aggregates).toArrow(),
        expected_df.toArrow(),
    )


def test_hot_key_is_spread_across_partitions(rows):
    numbered_df = with_row_number(rows, ["key"], ["id"], "number").withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.key == 5}) > 1


def test_ties_share_a_rank_and_nulls_are_unranked(rows):
    keyed_df = rows.dropna(subset="key")
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc_nulls_last("amount")))
    expected_df = keyed_df.withColumn("place", F.when(F.isnotnull("amount"), rank))
    ranked_df = keyed_df.join(
        places(keyed_df, ["key"], "amount", "place"), ["key", "amount"], "left"
    )
    assert_same_rows(
        ranked_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(rows, limit):
    numbered_df = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    top_df = top_n_per_group(rows, ["key"], ["id"], limit, "number")
    assert ("WindowGroupLimit" in get_physical_plan(top_df)) == (limit == 3)
    assert_same_rows(
        top_df.toArrow(), numbered_df.where(F.col("number") <= limit).toArrow()
    )
