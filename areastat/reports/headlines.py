"""The headline figures table. Every figure requires a unit, a geographic level and a source."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import recode
from areastat.functions.rounding import round_half_up, round_off_noise
from areastat.functions.territory import NATIONAL, infer_geo_level
from areastat.functions.text import trim_to_null, to_number, to_rate
from areastat.operators.reshape import union_all, to_long
from areastat.reports.findings import CARER_FINDINGS
from areastat.surveys.microdata import ALL_CARE


class FigureSpec(NamedTuple):
    """The unit and data source of a headline figure."""

    unit: str
    source: str


class OriginMetadata(NamedTuple):
    """The geographic level and data source shared by all figures from one origin."""

    geo_level: str
    source: str


LABEL_SEPARATOR = "·"

FIGURES = {
    "pct_women": FigureSpec("%", "time_use"),
    "hours_women": FigureSpec("hours", "time_use"),
    "hours_men": FigureSpec("hours", "time_use"),
    "workday_women": FigureSpec("hours", "time_use"),
    "workday_men": FigureSpec("hours", "time_use"),
    "unpaid_gap": FigureSpec("hours", "time_use"),
    "care_load": FigureSpec("per_100_women", "census"),
    "top_municipality": FigureSpec("text", "census"),
    "unsupported_tracts": FigureSpec("tracts", "census+establishments"),
    "unsupported_women": FigureSpec("women", "census+establishments"),
    "pct_searched": FigureSpec("%", "carer_survey"),
    "pct_prefers_home": FigureSpec("%", "carer_survey"),
    "pct_would_care_paid": FigureSpec("%", "carer_survey"),
}


def headline_figures(
    gap_df: DataFrame,
    workday_df: DataFrame,
    state_loads_df: DataFrame,
    municipality_loads_df: DataFrame,
    access_df: DataFrame,
    themes_df: DataFrame,
) -> DataFrame:
    """Compute the state and national headline figures, rounding each once from unrounded inputs."""
    unsupported_df = access_df.groupBy("state_key").agg(
        F.expr("count_if(unsupported) AS tracts"),
        F.expr("sum(IF(unsupported, women_15_59, 0)) AS women"),
    )
    top_municipality_df = (
        municipality_loads_df.where("care_load IS NOT NULL")
        .groupBy(F.expr("state_key AS scope"))
        .agg(F.expr("min_by(name, struct(-care_load, municipality_key)) AS value_text"))
        .selectExpr("*", "'top_municipality' AS figure", "double(NULL) AS value")
    )
    findings = ("searched", "prefers_home", "would_care_paid")
    figure_dfs = [
        _numbers(
            gap_df.where(f"activity = '{ALL_CARE}'"),
            pct_women="pct_women",
            hours_women="hours_women",
            hours_men="hours_men",
        ),
        _numbers(
            workday_df,
            workday_women="IF(sex = 'women', total_hours, NULL)",
            workday_men="IF(sex = 'men', total_hours, NULL)",
            unpaid_gap="IF(sex = 'women', unpaid_gap, NULL)",
        ),
        _numbers(state_loads_df, care_load="care_load"),
        _numbers(
            unsupported_df, unsupported_tracts="tracts", unsupported_women="women"
        ),
        _numbers(
            themes_df,
            f"'{NATIONAL}'",
            **{
                f"pct_{name}": f"IF({CARER_FINDINGS[name]}, pct, NULL)"
                for name in findings
            },
        ),
        top_municipality_df,
    ]
    return with_figure_metadata(union_all(figure_dfs))


def _numbers(
    frame: DataFrame, scope: str = "state_key", **value_exprs: str
) -> DataFrame:
    row_exprs = {
        figure: (f"double({expr})", "string(NULL)")
        for figure, expr in value_exprs.items()
    }
    return to_long(
        frame, [f"{scope} AS scope"], ("figure", "value", "value_text"), row_exprs
    )


def with_figure_metadata(figures_df: DataFrame) -> DataFrame:
    """Round each figure and add its unit, geographic level and source.

    Expects the columns ``scope``, ``figure``, ``value`` and ``value_text``.
    Figures without a value are dropped, and a figure with no known source fails the query.
    """
    return figures_df.select(
        "scope",
        "figure",
        round_half_up(round_off_noise("value"), precision=12).alias("value_num"),
        "value_text",
        recode("figure", {name: spec.unit for name, spec in FIGURES.items()}).alias(
            "unit"
        ),
        infer_geo_level("scope").alias("geo_level"),
        _require_source(
            "figure", {name: spec.source for name, spec in FIGURES.items()}
        ),
    ).where("value_num IS NOT NULL OR value_text IS NOT NULL")


def parse_labelled_figures(
    df: DataFrame,
    origins: Mapping[str, OriginMetadata],
    units: Sequence[tuple[str, str]],
) -> DataFrame:
    """Parse a manually maintained list of figures into typed columns.

    Each row has a ``key`` such as 'Census · women 15 to 59' and a numeric or text ``value``.
    The prefix before the separator must be in ``origins``, or the query fails. A numeric value gets the unit
    of the first (phrase, unit) pair whose phrase appears in its key, or null if none matches.
    """
    origin, label = (
        f"trim(get(split(key, '{LABEL_SEPARATOR}'), {index}))" for index in (0, 1)
    )
    is_text = to_number("value").isNull()
    unit = F.when(is_text, "text")
    for phrase, unit_name in units:
        unit = unit.when(F.col("key").contains(phrase), unit_name)
    return df.select(
        "key",
        F.expr(f"{label} AS label"),
        to_rate("value", precision=12).alias("value_num"),
        F.when(is_text, trim_to_null("value")).alias("value_text"),
        unit.alias("unit"),
        recode(
            origin, {prefix: metadata.geo_level for prefix, metadata in origins.items()}
        ).alias("geo_level"),
        _require_source(
            origin, {prefix: metadata.source for prefix, metadata in origins.items()}
        ),
    )


def _require_source(key_expr: str, sources: Mapping[str, str]) -> Column:
    return F.coalesce(
        recode(key_expr, sources),
        F.expr(f"raise_error('No source is known for ' || {key_expr})"),
    ).alias("source")
