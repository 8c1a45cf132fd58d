"""Half-up and half-even rounding for the published tables.

Both modes use a double's decimal string representation, so 2.675 is a tie even though its binary
value is slightly lower. A result that overflows its decimal type is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: str, precision: int = 5, scale: int = 1) -> Column:
    """Round ties away from zero."""
    return F.expr(f"try_cast({value} AS DECIMAL({precision}, {scale}))")


def round_half_even(
    value: str, precision: int = 5, scale: int = 1, places: int | None = None
) -> Column:
    """Round ties to the even digit, at ``places`` decimals (by default the scale of the type)."""
    return round_half_up(
        f"bround({value}, {scale if places is None else places})", precision, scale
    )


def round_off_noise(value: str) -> str:
    """Return a SQL expression that rounds away floating-point error in a sum of doubles.

    The error depends on summation order, which must not affect tie-breaking.
    """
    return f"round({value}, 9)"
