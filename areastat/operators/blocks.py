"""Aligned integer blocks (dyadic intervals) that convert a range join into an equi-join.

A block is a run of 2^k integers starting at a multiple of 2^k. Each value belongs to one block of
each size, and a range is the disjoint union of at most two blocks of each size. A value is therefore
in a range if and only if they share a block, and they never share more than one.

Values are offset by one so that no range uses a block starting at 0. Small values then map to only
a few blocks, regardless of how large the other values are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from areastat.functions.expressions import literals

_SIZES = 64


def _block_id(position: str) -> str:
    return f"({position}) * {_SIZES} + _bits"


class RangeBlockIndex:
    """A block index over a non-negative integer column of a DataFrame."""

    def __init__(self, frame: DataFrame, number: str):
        self._shifted = f"(bigint({number}) + 1)"
        # The distinct floor(log2) exponents of the offset values. Safe to collect: there are at most 63.
        exponents = frame.selectExpr(f"length(bin({self._shifted})) - 1").distinct()
        self._powers = {power for (power,) in exponents.collect()} or {0}

    def holding(self, frame: DataFrame) -> DataFrame:
        """Explode each row into one row per ``block`` that contains its value."""
        position = f"shiftright({self._shifted}, _bits)"
        exploded = self._by_size(frame).where(f"{position} > 0")
        return exploded.selectExpr(*frame.columns, f"{_block_id(position)} AS block")

    def covering(
        self, frame: DataFrame, ranges: Sequence[tuple[str, str | None]]
    ) -> DataFrame:
        """Explode each row into one row per ``block`` of its inclusive ranges. An upper bound of None is unbounded."""
        upper_limit = 2 ** (max(self._powers) + 1)
        block_exprs = []
        for low, high in ranges:
            end = (
                f"{upper_limit}L"
                if high is None
                else f"least(bigint({high}) + 2, {upper_limit}L)"
            )
            first = f"(shiftright(bigint({low}), _bits) + 1)"
            last = f"(shiftright({end}, _bits) - 1)"
            # For each block size, only the first and last blocks in a range can be missing their sibling.
            block_exprs.append(
                f"IF({first} <= {last} AND {first} % 2 = 1, {_block_id(first)}, 0)"
            )
            block_exprs.append(
                f"IF({first} <= {last} AND {last} % 2 = 0, {_block_id(last)}, 0)"
            )
        # Without pruning, a few large outliers would fan out every unbounded range to all the empty blocks below them.
        empty_block_ids = [
            0,
            *(
                _SIZES + power
                for power in range(max(self._powers))
                if power not in self._powers
            ),
        ]
        candidates = self._by_size(frame).selectExpr(
            *frame.columns, f"explode(array({', '.join(block_exprs)})) AS block"
        )
        return candidates.where(f"block NOT IN ({literals(empty_block_ids)})")

    def _by_size(self, frame: DataFrame) -> DataFrame:
        return frame.selectExpr(
            "*", f"explode(sequence(0, {max(self._powers)})) AS _bits"
        )
