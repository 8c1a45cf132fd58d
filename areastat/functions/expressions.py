"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | bool | int | float | None


def sums(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats are rendered as doubles rather than decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def recode(code_expr: str, labels: Mapping[Scalar, Scalar]) -> Column:
    """Map codes to labels, returning null for unmapped codes."""
    when_clauses = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return F.expr(f"CASE {code_expr} {when_clauses} END" if labels else "NULL")


def bucketize(value: str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Map a value to its bucket label, or null if out of range. Buckets include their upper bound."""
    buckets = zip(edges[:-1], edges[1:], labels, strict=True)
    when_clauses = " ".join(
        f"WHEN {value} > {low} AND {value} <= {high} THEN {literal(label)}"
        for low, high, label in buckets
    )
    return F.expr(f"CASE {when_clauses} END")
