"""Precomputed results for every selection (filter combination) on the published survey tables.

Each row is exploded into the selections it matches, so a table takes one pass instead of a query per selection.
These tables have one row per state and category, which bounds both filter cardinality and result size.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, literals
from areastat.operators.reshape import union_all
from areastat.publishing import catalog
from areastat.publishing.lookups import display_order

ANY = "*"
SEPARATOR = "|"


class SelectionSpec(NamedTuple):
    """A table with its value column, equality filter columns and prefix filters."""

    spec: catalog.TableSpec
    value: str
    equal: Sequence[str]
    starting: Mapping[str, Sequence[str]] = {}


SURVEY_TABLES = (
    SelectionSpec(
        catalog.TIME_USE_ACTIVITY_TABLE,
        "pct_doing",
        ("scope", "sex"),
        {"activity": ("cuid_",)},
    ),
    SelectionSpec(
        catalog.WOMEN_CARE_BY_GROUP, "pct_caring", ("state_key", "breakdown")
    ),
    SelectionSpec(catalog.CARER_SURVEY_THEMES, "pct", ("theme",)),
)


def evaluate_selections(
    published: Mapping[str, DataFrame], tables: Sequence[SelectionSpec] = SURVEY_TABLES
) -> DataFrame:
    """Return every selection's rows, numbered in display order, with its ``sources`` and ``geo_levels``.

    A selection is 'refused' if it would mix breakdowns and 'empty' if no rows match. Both produce a single row.
    """
    return union_all(
        _evaluate_table_selections(published[table.spec.name], table)
        for table in tables
    )


def _evaluate_table_selections(df: DataFrame, table: SelectionSpec) -> DataFrame:
    spec = table.spec
    filter_cols = [*table.equal, *table.starting]
    selections_df = df.agg(
        *(F.expr(f"collect_set({name}) AS {name}") for name in table.equal)
    )
    matched_df = df
    for name in filter_cols:
        if name in table.starting:
            choices = f"array({literals(table.starting[name])})"
            matches = f"filter({choices}, prefix -> startswith({name}, prefix))"
        else:
            choices, matches = name, f"array({name})"
        selections_df = selections_df.selectExpr(
            "*", f"explode(array_prepend({choices}, '{ANY}')) AS chosen_{name}"
        )
        matched_df = matched_df.selectExpr(
            "*", f"explode(array_prepend({matches}, '{ANY}')) AS chosen_{name}"
        )

    selection_expr = f"concat_ws('{SEPARATOR}', {', '.join(f'chosen_{name}' for name in filter_cols)}) AS selection"
    mixes_breakdowns = (
        f"chosen_{spec.never_mixed} = '{ANY}'" if spec.never_mixed else "false"
    )
    window = Window.partitionBy("selection")
    results_df = (
        matched_df.where(f"NOT {mixes_breakdowns}")
        .selectExpr("*", selection_expr)
        .select(
            "selection",
            F.row_number().over(window.orderBy(*display_order(spec))).alias("position"),
            F.concat_ws(SEPARATOR, *spec.key).alias("row_key"),
            F.col(table.value).alias("value"),
            *(
                F.sort_array(F.collect_set(name).over(window)).alias(f"{name}s")
                for name in ("source", "geo_level")
            ),
        )
    )
    return (
        selections_df.selectExpr(selection_expr, f"{mixes_breakdowns} AS refused")
        .join(results_df, "selection", "left")
        .selectExpr(
            f"{literal(spec.name)} AS table_name",
            "selection",
            "coalesce(position, 0) AS list_order",
            "CASE WHEN refused THEN 'refused' WHEN position IS NULL THEN 'empty' ELSE 'ok' END AS status",
            "row_key",
            "value",
            "sources",
            "geo_levels",
        )
    )
