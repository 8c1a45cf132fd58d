"""Publish a release of tables, and validate a published release against the current sources and model."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.concurrency import map_concurrently
from areastat.functions.expressions import literal
from areastat.functions.rounding import round_off_noise
from areastat.functions.territory import NATIONAL
from areastat.operators.reshape import create_small_dataframe, union_all, to_long
from areastat.plans.study import Study
from areastat.publishing import catalog
from areastat.publishing.fallback import UnusableTableError, read_stored
from areastat.publishing.store import as_indicator
from areastat.surveys.microdata import ALL_CARE
from areastat.workspace import materialize

log = logging.getLogger(__name__)


class _TableControls(NamedTuple):
    """Control figures for one table: aggregates grouped by ``scope``, which identifies an area at ``geo_level``."""

    spec: catalog.TableSpec
    geo_level: str
    scope: str
    figures: dict[str, str]


_CONTROLS = (
    _TableControls(
        catalog.FACILITY_MAP_LAYER,
        "state",
        "left(municipality_key, 2)",
        {"facilities": "count(id)", "support_facilities": "count_if(is_support)"},
    ),
    _TableControls(
        catalog.TRACT_SUPPORT_ACCESS,
        "state",
        "state_key",
        {
            "unsupported_tracts": "count_if(unsupported)",
            "unsupported_women": "sum(IF(unsupported, women_15_59, 0))",
        },
    ),
    _TableControls(
        catalog.MUNICIPALITY_SUMMARY,
        "state",
        "state_key",
        {"municipalities": "count(municipality_key)"},
    ),
    _TableControls(
        catalog.SUPPLY_HISTORY,
        "state",
        "area_key",
        {"latest_supply": "sum(IF(edition = latest, facilities, 0))"},
    ),
    _TableControls(
        catalog.DOUBLE_WORKDAY,
        "state",
        "state_key",
        {
            "unpaid_gap": "max(unpaid_gap)",
            "workday_women": "max(IF(sex = 'women', total_hours, NULL))",
        },
    ),
    _TableControls(
        catalog.TIME_USE_GENDER_GAP,
        "state",
        "state_key",
        {"pct_women": f"max(IF(activity = '{ALL_CARE}', pct_women, NULL))"},
    ),
    _TableControls(
        catalog.CARER_SURVEY_THEMES,
        NATIONAL,
        "geo_level",
        {
            "pct_prefers_home": "max(IF(theme = 'preference' AND category = '1', pct, NULL))"
        },
    ),
    _TableControls(
        catalog.ZONE_PROGRAMME_APPRAISAL,
        "municipality",
        "municipality_key",
        {
            "realistic_npv": "max(IF(scenario = 'realistic' AND indicator = 'npv', value, NULL))"
        },
    ),
)
TABLES = tuple(controls.spec for controls in _CONTROLS)


def publish(
    study: Study, folder: str, specs: tuple[catalog.TableSpec, ...] = TABLES
) -> None:
    """Write the release tables as Parquet, overwriting any existing ones."""
    map_concurrently(
        study.spark,
        lambda spec: as_indicator(getattr(study, spec.name), spec).write_parquet(
            folder
        ),
        specs,
    )


class ReleaseValidator:
    """Validates any number of releases against control figures recomputed once from a study's sources."""

    def __init__(self, study: Study):
        self._spark = study.spark
        self._latest = max(study.editions, default=None)
        self._scopes = {
            NATIONAL: create_small_dataframe(
                study.spark, [(NATIONAL,)], "scope string"
            ),
            "state": study.populations("state").selectExpr("state_key AS scope"),
            "municipality": study.zones.where(
                "households_in_need IS NOT NULL"
            ).selectExpr("municipality_key AS scope"),
        }
        self._expected = self._all(
            lambda controls: self._figures(controls, getattr(study, controls.spec.name))
        )

    def report(self, folder: str) -> DataFrame:
        """Return one row per scope and control, logging a warning for each failure. The release is not modified.

        Figures are compared at one decimal place, and programme NPVs in whole pesos. An unreadable
        table fails only its own controls.
        """
        actual_df = self._all(lambda controls: self._stored_figures(controls, folder))

        def build_match_expr(scale: int) -> str:
            return f"round({round_off_noise('expected')}, {scale}) = round({round_off_noise('obtained')}, {scale})"

        report = materialize(
            self._expected.withColumnRenamed("figure", "expected")
            .join(
                actual_df.withColumnRenamed("figure", "obtained"),
                ["scope", "control"],
                "left",
            )
            .selectExpr(
                "*",
                f"IF(control = 'realistic_npv', {build_match_expr(0)}, {build_match_expr(1)}) IS TRUE AS ok",
            )
        )
        # Safe to collect: at most nine rows per state and one per municipality, and municipality keys have five digits.
        for scope, control, expected, actual, _ in sorted(
            report.where("NOT ok").collect()
        ):
            log.warning(
                "%s: %s of %s is %s, but should be %s.",
                folder,
                control,
                scope,
                actual,
                expected,
            )
        return report

    def _all(self, compute_figures: Callable[[_TableControls], DataFrame]) -> DataFrame:
        return union_all(map_concurrently(self._spark, compute_figures, _CONTROLS))

    def _figures(self, controls: _TableControls, df: DataFrame) -> DataFrame:
        """Compute the control figures per scope. Placeholder rows give empty scopes zero counts and null values."""
        scoped_df = df.selectExpr(
            "*",
            f"{controls.scope} AS scope",
            f"string({literal(self._latest)}) AS latest",
        )
        placeholders = self._scopes[controls.geo_level].withColumn(
            "is_checked", F.lit(True)
        )
        agg_exprs = (
            F.expr(f"double({expr}) AS {name}")
            for name, expr in controls.figures.items()
        )
        totals = (
            scoped_df.unionByName(placeholders, allowMissingColumns=True)
            .groupBy("scope")
            .agg(F.expr("any(is_checked) AS is_checked"), *agg_exprs)
            .where("is_checked")
        )
        columns_by_control = {name: [name] for name in controls.figures}
        return materialize(
            to_long(totals, ["scope"], ("control", "figure"), columns_by_control)
        )

    def _stored_figures(self, controls: _TableControls, folder: str) -> DataFrame:
        try:
            return self._figures(
                controls, read_stored(self._spark, controls.spec, folder)
            )
        except (UnusableTableError, PySparkException, Py4JJavaError) as exc:
            log.warning(
                "%s cannot be checked. %s",
                controls.spec.name,
                str(exc).partition("\n")[0],
            )
            return create_small_dataframe(
                self._spark, [], "scope string, control string, figure double"
            )
