"""Schema enforcement: required columns, data types and column order."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from areastat.functions import text
from areastat.functions.expressions import quoted


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing_columns)}.")


def conform_to_schema(df: DataFrame, schema: str, trim_text: bool = True) -> DataFrame:
    """Select the schema's columns in order and convert them to the declared types.

    Strings are parsed and other types are cast; invalid or out-of-range values become null. Columns
    that remain strings are trimmed, with blanks converted to null, unless ``trim_text`` is False.
    """
    target_schema = StructType.fromDDL(schema)
    require_columns(df, target_schema.names)
    conversions = {}
    for field in target_schema:
        source_type = df.schema[field.name].dataType
        if source_type != field.dataType or (trim_text and source_type == StringType()):
            conversions[field.name] = (
                _parse_field(field)
                if source_type == StringType()
                else _cast_field(field)
            )
    if not conversions and df.columns == target_schema.names:
        return df
    return df.withColumns(conversions).selectExpr(*map(quoted, target_schema.names))


def _cast_field(field: StructField) -> Column:
    return F.expr(f"try_cast({quoted(field.name)} AS {field.dataType.simpleString()})")


def _parse_field(field: StructField) -> Column:
    match field.dataType:
        case StringType():
            return text.trim_to_null(field.name)
        case IntegralType():
            return text.to_count(field.name, field.dataType.simpleString())
        case DecimalType(precision=precision, scale=scale):
            return text.to_rate(field.name, precision, scale)
        case DoubleType():
            return text.to_number(field.name)
        case BooleanType():
            return text.to_flag(field.name)
        case _:
            return _cast_field(field)
