"""Parse typed values from string columns.

The statistical sources mix numbers with markers such as ``*``, ``N/D`` and ``NA``. Values that
fail to parse or overflow their type become null; they never default to zero or raise an error.
Every parser takes the name of a string column.
"""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, quoted

# Reject 'NaN', 'Infinity', '1d' and hexadecimal floats, which Spark's cast accepts but are not valid data.
# The cast validates the rest of the syntax.
_DECIMAL_PATTERN = r"\A *+[+-]?+[0-9.]++(?:[eE][+-]?+[0-9]++)?+ *+\z"
_YEAR_MONTH_PATTERN = r"\A *(?!0000)[0-9]{4}-(0[1-9]|1[0-2]) *\z"

# Code points of the Latin, Greek and Cyrillic blocks that contain accented letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))


def trim_to_null(column: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({quoted(column)}), '')")


def _when_numeric(column: str, value_expr: str) -> Column:
    return F.expr(
        f"CASE WHEN {quoted(column)} RLIKE {literal(_DECIMAL_PATTERN)} THEN {value_expr} END"
    )


def to_number(column: str) -> Column:
    """Parse a finite double."""
    double_expr = f"try_cast({quoted(column)} AS DOUBLE)"
    # Only strings with an exponent or hundreds of digits can overflow, so avoid parsing the others twice.
    may_overflow = f"contains({quoted(column)}, 'e') OR contains({quoted(column)}, 'E') OR length({quoted(column)}) > 300"
    return _when_numeric(
        column,
        f"IF(({may_overflow}) AND abs({double_expr}) = double('inf'), NULL, {double_expr})",
    )


def to_count(column: str, integer_type: str = "bigint") -> Column:
    """Parse an integer, truncating toward zero: '1026.0' and '1026.9' both become 1026."""
    integer_expr = f"try_cast({quoted(column)} AS {integer_type})"
    truncated_expr = (
        f"try_cast(try_cast({quoted(column)} AS DECIMAL(38, 19)) AS {integer_type})"
    )
    return _when_numeric(
        column,
        f"IF(contains({quoted(column)}, '.'), {truncated_expr}, coalesce({integer_expr}, {truncated_expr}))",
    )


def to_rate(column: str, precision: int = 5, scale: int = 1) -> Column:
    """Parse a decimal, rounding half up from the digits as written: '16.25' becomes 16.3."""
    return _when_numeric(
        column, f"try_cast({quoted(column)} AS DECIMAL({precision}, {scale}))"
    )


def to_flag(column: str) -> Column:
    """Parse a boolean from true/false, t/f, yes/no, y/n or 1/0, ignoring case."""
    return F.expr(f"try_cast({quoted(column)} AS BOOLEAN)")


def to_month(column: str) -> Column:
    """Parse a YYYY-MM string as the first day of that month."""
    quoted_column = quoted(column)
    return F.expr(
        f"IF({quoted_column} RLIKE {literal(_YEAR_MONTH_PATTERN)}, try_cast(trim({quoted_column}) || '-01' AS DATE), NULL)"
    )


def strip_accents(column: str) -> Column:
    """Replace accented letters with their base letters, so that Á sorts as A and ñ as n."""
    accented, unaccented = _build_accent_translation()
    return F.regexp_replace(
        F.translate(F.expr(quoted(column)), accented, unaccented),
        r"[\u0300-\u036f]",
        "",
    )


def column_name(header: str) -> str:
    """A lower-case identifier for a free-text header: '% hogares / jefa' gives 'pct_hogares_jefa'."""
    normalised = _strip_combining_marks(header).lower().replace("%", "pct")
    name = "_".join(re.findall("[a-z0-9]+", normalised))
    return f"c_{name}" if name[:1].isdigit() else name


def _strip_combining_marks(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    letters = (chr(code_point) for block in _ACCENTED_BLOCKS for code_point in block)
    base_by_letter = {
        letter: base
        for letter in letters
        if len(base := _strip_combining_marks(letter)) == 1 and base != letter
    }
    return "".join(base_by_letter), "".join(base_by_letter.values())
