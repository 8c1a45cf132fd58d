import pytest

from areastat.operators.blocks import RangeBlockIndex
from areastat.operators.reshape import create_small_dataframe


@pytest.mark.parametrize(
    "numbers",
    [[0], list(range(15)), list(range(16)), [0, 1, 127, 128, 100_000, 2**31 - 1]],
)
def test_block_join_matches_each_number_once_per_containing_range(spark, numbers):
    endpoints = [*numbers, max(numbers) + 3]
    ranges = [(low, high) for low in endpoints for high in endpoints]
    numbers_df = create_small_dataframe(spark, [(n,) for n in numbers], "number bigint")
    block_index = RangeBlockIndex(numbers_df, "number")
    ranges_df = create_small_dataframe(spark, ranges, "low bigint, high bigint")
    closed_matches, unbounded_matches = (
        sorted(
            block_index.covering(ranges_df, [("low", high_col)])
            .join(block_index.holding(numbers_df), "block")
            .drop("block")
            .collect()
        )
        for high_col in ("high", None)
    )
    assert closed_matches == [
        (low, high, n) for low, high in ranges for n in numbers if low <= n <= high
    ]
    assert unbounded_matches == [
        (low, high, n) for low, high in ranges for n in numbers if low <= n
    ]
