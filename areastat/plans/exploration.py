"""Build curated care supply, demand and access files from the raw directory, census and time-use survey."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.access import summaries
from areastat.census.areas import at_level
from areastat.concurrency import map_concurrently
from areastat.operators.reshape import union_all
from areastat.plans.study import Study
from areastat.publishing import catalog
from areastat.publishing.store import as_curated
from areastat.sources.delimited import write_csv
from areastat.workspace import materialize

log = logging.getLogger(__name__)

TABLES = (
    catalog.CARE_FACILITIES,
    catalog.CENSUS_AREAS,
    catalog.TRACT_CARE_DESERTS,
    catalog.MUNICIPALITY_SUPPLY_DEMAND,
    catalog.TIME_USE_ACTIVITY_TABLE,
)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the five curated tables and the missing-location counts as CSV, and return a summary per state."""
    study = Study.open(spark, input_dir)

    def write_table(spec: catalog.TableSpec) -> DataFrame:
        table = as_curated(getattr(study, spec.name), spec)
        table.write_csv(output_dir)
        return table.frame

    facilities, areas, care_deserts, _, _ = map_concurrently(spark, write_table, TABLES)
    gap_counts = materialize(location_gaps(facilities, areas, care_deserts))
    write_csv(gap_counts, f"{output_dir}/location_gaps")
    for row in gap_counts.collect():
        log.info("%s: %d", row.gap.replace("_", " ").capitalize(), row.rows)
    return build_state_summary(facilities, areas, care_deserts)


def location_gaps(
    facilities: DataFrame, areas: DataFrame, care_deserts: DataFrame
) -> DataFrame:
    """Return two rows counting the facilities and tracts excluded from the distance analysis for lack of a location."""
    missing_locations = {
        "facilities_without_coordinates": facilities.where("lat IS NULL"),
        "tracts_without_a_centre": at_level(areas, "tract").join(
            care_deserts, "tract_key", "left_anti"
        ),
    }
    return union_all(
        df.selectExpr(f"'{gap}' AS gap", "count(*) AS rows")
        for gap, df in missing_locations.items()
    )


def build_state_summary(
    facilities: DataFrame, areas: DataFrame, care_deserts: DataFrame
) -> DataFrame:
    """Summarize facilities, care deserts and the within-municipality share of access variance per census state."""
    facility_types = {
        "childcare": "childcare",
        "elder_homes": "elder_home",
        "day_centres": "day_centre",
    }
    facility_counts = facilities.groupBy("state_key").agg(
        F.expr("count(*) AS facilities"),
        *(
            F.expr(f"count_if(facility_type = '{value}') AS {alias}")
            for alias, value in facility_types.items()
        ),
    )
    within_variance = (
        summaries.decompose_access_variance(care_deserts)
        .groupBy("state_key")
        .agg(
            F.expr(
                "max(IF(measure = 'childcare_1km', within_pct, NULL)) AS within_pct_childcare"
            ),
            F.expr(
                "max(IF(measure = 'elder_care_1km', within_pct, NULL)) AS within_pct_elder_care"
            ),
        )
    )
    return (
        at_level(areas, "state")
        .select("state_key")
        .join(facility_counts, "state_key", "left")
        .join(
            summaries.aggregate_care_deserts(care_deserts, "state_key").drop(
                "children_in_deserts"
            ),
            "state_key",
            "left",
        )
        .fillna(0)
        .join(within_variance, "state_key", "left")
    )
