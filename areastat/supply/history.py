"""Historical counts of support facilities across directory editions.

There is at most one edition per month, so windows and arrays over editions stay small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.directory.listings import SECTORS, SUPPORT_TYPES, filter_care_listings
from areastat.functions.expressions import literals
from areastat.functions.periods import semester_label, semester_number
from areastat.functions.territory import KEY_LENGTHS, explode_areas
from areastat.operators.reshape import complete_grid
from areastat.workspace import materialize

SERIES_KEY = ("area_key", "series")
TOTAL = "total"


def _filter_support_listings(listings_df: DataFrame) -> DataFrame:
    return filter_care_listings(listings_df).where("is_support")


def build_supply_grid(listings_df: DataFrame, editions: Sequence[str]) -> DataFrame:
    """Count facilities per state or municipality, edition, type and sector, including combinations with none."""
    counts_df = materialize(
        _filter_support_listings(listings_df)
        .select(
            "id", "edition", "state_key", "municipality_key", "facility_type", "sector"
        )
        .distinct()
        .withColumn("area_key", explode_areas())
        .groupBy("area_key", "edition", "facility_type", "sector")
        .agg(F.expr("count(*) AS facilities"))
    )
    dimensions = {
        "edition": editions,
        "facility_type": SUPPORT_TYPES,
        "sector": list(SECTORS.values()),
    }
    return (
        complete_grid(counts_df, ["area_key"], dimensions)
        .withColumn("semester", semester_number("edition"))
        .withColumn("semester", semester_label("semester"))
        .select(
            "area_key", "edition", "semester", "facility_type", "sector", "facilities"
        )
    )


def get_latest_total(history_df: DataFrame) -> int:
    """Return the total facility count across all states in the latest edition, or 0 if there is no data."""
    states_df = history_df.where(f"length(area_key) = {KEY_LENGTHS['state']}")
    latest_row = (
        states_df.groupBy("edition")
        .agg(F.sum("facilities"))
        .orderBy(F.desc("edition"))
        .first()
    )
    return latest_row[1] if latest_row else 0


def _aggregate_series_by_edition(history_df: DataFrame) -> DataFrame:
    series_df = history_df.withColumn(
        "series", F.expr(f"explode(array(facility_type, '{TOTAL}'))")
    )
    return series_df.groupBy(*SERIES_KEY, "edition").agg(
        F.expr("sum(facilities) AS facilities")
    )


def compute_overall_change(history_df: DataFrame) -> DataFrame:
    """Compute the supply in the first and latest editions and the percentage change, per area and series."""
    endpoints_df = (
        _aggregate_series_by_edition(history_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("min(edition) AS first_edition"),
            F.expr("max(edition) AS latest_edition"),
            F.expr("min_by(facilities, edition) AS first_supply"),
            F.expr("max_by(facilities, edition) AS latest_supply"),
        )
    )
    return endpoints_df.selectExpr(
        "*",
        "try_divide(100D * (latest_supply - first_supply), first_supply) AS change_pct",
    )


def resample_to_semesters(history_df: DataFrame) -> DataFrame:
    """Resample each series to semesters, taking the latest edition in each semester and forward-filling gaps."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("edition")
    resampled_df = (
        _aggregate_series_by_edition(history_df)
        .withColumn("own", semester_number("edition"))
        .withColumns(
            {"first": F.first("own").over(window), "next": F.lead("own").over(window)}
        )
        .where("next IS NULL OR next > own")
        .withColumn("number", F.expr("explode(sequence(own, coalesce(next - 1, own)))"))
    )
    return resampled_df.select(
        *SERIES_KEY,
        semester_label("number").alias("semester"),
        F.expr("number - first + 1 AS period"),
        "edition",
        "facilities",
        F.expr("number > own AS filled"),
    )


def compute_turnover(listings_df: DataFrame, editions: Sequence[str]) -> DataFrame:
    """Count facilities that stayed, entered, exited or returned since the prior edition, per state, type and edition.

    Collecting each facility's editions into a set avoids a self-join between editions.
    """
    group_keys = ["state_key", "facility_type"]
    editions_expr = f"CAST(array({literals(editions)}) AS ARRAY<STRING>)"
    presence_df = (
        _filter_support_listings(listings_df)
        .groupBy(*group_keys, "id")
        .agg(
            F.expr(
                f"collect_set(int(array_position({editions_expr}, edition))) AS listed"
            )
        )
        .selectExpr(
            *group_keys,
            "listed",
            "explode(array_union(listed, transform(listed, n -> n + 1))) AS number",
        )
        .where(f"number BETWEEN 2 AND {len(editions)}")
        .selectExpr(
            *group_keys,
            f"get({editions_expr}, number - 1) AS edition",
            "array_contains(listed, number) AS now",
            "array_contains(listed, number - 1) AS before",
            "array_min(listed) < number AS known",
        )
    )
    counts_df = presence_df.groupBy(*group_keys, "edition").agg(
        F.expr("count_if(now AND before) AS stayed"),
        F.expr("count_if(now AND NOT before) AS entered"),
        F.expr("count_if(before AND NOT now) AS exited"),
        F.expr("count_if(now AND NOT before AND known) AS returned"),
    )
    grid_df = complete_grid(
        materialize(counts_df),
        ["state_key"],
        {"facility_type": SUPPORT_TYPES, "edition": editions[1:]},
    )
    previous_edition_expr = f"get({editions_expr}, int(array_position({editions_expr}, edition)) - 2) AS previous_edition"
    return grid_df.selectExpr(
        *group_keys,
        "edition",
        previous_edition_expr,
        "stayed",
        "entered",
        "exited",
        "returned",
    )
