"""Calendar arithmetic for editions ('YYYY-MM'), semesters ('YYYY-S1'), months and weeks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_DAY = 86_400_000_000


def semester_number(edition: str) -> Column:
    """Return the number of semesters since year 0, so that consecutive semesters differ by one."""
    return F.expr(
        f"2 * int(left({edition}, 4)) + IF(int(substring({edition}, 6, 2)) <= 6, 0, 1)"
    )


def semester_label(number: str) -> Column:
    """Format a semester number as 'YYYY-S1' or 'YYYY-S2'."""
    return F.expr(
        f"lpad(string(({number}) div 2), 4, '0') || '-S' || string(({number}) % 2 + 1)"
    )


def add_semesters(semester: str, offset: str) -> Column:
    """Add ``offset`` semesters to a semester label and return the new label."""
    return semester_label(
        f"2 * int(left({semester}, 4)) + int(right({semester}, 1)) - 1 + {offset}"
    )


def _utc_date_expr(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})) div {_MICROSECONDS_PER_DAY}))"


def utc_week_start(timestamp: str) -> Column:
    """Return the Monday of a timestamp's week in UTC, regardless of the session time zone."""
    return F.expr(
        f"date_sub({_utc_date_expr(timestamp)}, weekday({_utc_date_expr(timestamp)}))"
    )


def utc_month_start(timestamp: str) -> Column:
    """Return the first day of a timestamp's month in UTC, regardless of the session time zone."""
    return F.expr(f"trunc({_utc_date_expr(timestamp)}, 'month')")
