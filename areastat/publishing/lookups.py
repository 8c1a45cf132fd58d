"""Validated lookups on the published tables, for use by the serving layer."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.appraisal.zones import STANDARD_SCENARIOS
from areastat.directory.listings import FACILITY_TYPES
from areastat.functions.expressions import Scalar, literals, quoted
from areastat.functions.territory import KEY_PATTERNS
from areastat.publishing.catalog import TableSpec
from areastat.publishing.fallback import ReadMode, read_published
from areastat.supply.forecasts import METHODS
from areastat.surveys.carers import THEME_BASES
from areastat.surveys.time_use import AGE_GROUPS, UNPAID_ACTIVITIES

# Key columns that use a custom sort order instead of alphabetical order.
CATEGORY_ORDERS = {
    "sex": ("women", "men"),
    "activity": UNPAID_ACTIVITIES,
    "group_label": (
        *AGE_GROUPS,
        "employed",
        "home",
        "student",
        "retired",
        "unemployed",
        "other",
    ),
    "theme": tuple(THEME_BASES),
    "facility_type": tuple(FACILITY_TYPES.values()),
    "method": METHODS,
    "scenario": (*STANDARD_SCENARIOS, "expected"),
}


class EmptySelectionError(LookupError):
    """Raised when a selection unexpectedly matches no rows."""


class Extract(NamedTuple):
    """Selected rows, with their sources and geographic levels stored once as metadata."""

    sources: list[str]
    geo_levels: list[str]
    rows: DataFrame


@dataclass(frozen=True)
class IndicatorReader:
    """Reader for published tables, backed by a primary store, CSV copies, or both."""

    spark: SparkSession
    primary_dir: str | None = None
    csv_dir: str | None = None
    mode: ReadMode = "auto"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a full table from whichever store is available."""
        return read_published(
            self.spark, spec, self.primary_dir, self.csv_dir, self.mode
        ).frame

    def select(
        self,
        spec: TableSpec,
        only: str | None = None,
        starting: Mapping[str, str] | None = None,
        containing: Mapping[str, str] | None = None,
        **equality_filters: Scalar,
    ) -> DataFrame:
        """Return the rows that match all filters. Equality filters set to None are ignored.

        ``only`` names a boolean column that must be true. Territory keys must be well formed, and a table
        with several breakdowns of the same population must be filtered to one of them.
        """
        equality_filters = {
            name: value for name, value in equality_filters.items() if value is not None
        }
        if spec.never_mixed and spec.never_mixed not in equality_filters:
            raise ValueError(
                f"Choose a {spec.never_mixed}: those of {spec.name} must not be mixed."
            )
        for level, pattern in KEY_PATTERNS.items():
            key = equality_filters.get(f"{level}_key")
            if key is not None and not (
                isinstance(key, str) and re.fullmatch(pattern, key)
            ):
                raise ValueError(f"{key!r} is no {level} key.")
        conditions = [
            F.col(quoted(name)) == value for name, value in equality_filters.items()
        ]
        conditions += [
            F.col(quoted(name)).startswith(prefix)
            for name, prefix in (starting or {}).items()
        ]
        conditions += [
            F.col(quoted(name)).contains(substring)
            for name, substring in (containing or {}).items()
        ]
        conditions += [F.col(quoted(only))] if only else []
        df = self.read(spec)
        for condition in conditions:
            df = df.where(condition)
        return df

    def find(
        self, spec: TableSpec, **conditions: Scalar | Mapping[str, str]
    ) -> DataFrame:
        """Like ``select``, but raise ``EmptySelectionError`` if no rows match."""
        df = self.select(spec, **conditions)
        if df.isEmpty():
            raise EmptySelectionError(f"{spec.name} has no row with {conditions}.")
        return df


def display_order(spec: TableSpec, descending_col: str | None = None) -> list[Column]:
    """Return sort expressions for the table's key, applying custom category orders.

    ``descending_col`` and ``spec.listed_by``, if set, take precedence over the last key column.
    """
    sort_cols = []
    for name in spec.key:
        if name == spec.key[-1]:
            sort_cols += [F.desc_nulls_last(descending_col)] if descending_col else []
            sort_cols += [F.col(spec.listed_by)] if spec.listed_by else []
        if name in CATEGORY_ORDERS:
            position = f"nullif(array_position(array({literals(CATEGORY_ORDERS[name])}), {name}), 0)"
            sort_cols.append(F.expr(position).asc_nulls_last())
        sort_cols.append(F.col(name))
    return sort_cols


def sort_for_display(
    df: DataFrame, spec: TableSpec, descending_col: str | None = None
) -> DataFrame:
    """Sort the rows by ``display_order``."""
    return df.orderBy(*display_order(spec, descending_col))


def build_extract(df: DataFrame) -> Extract:
    """Move sources and geographic levels into metadata. The catalog bounds the number of values collected."""
    sources, levels = df.selectExpr(
        "sort_array(collect_set(source))", "sort_array(collect_set(geo_level))"
    ).first()
    return Extract(sources, levels, df.drop("source", "geo_level"))
