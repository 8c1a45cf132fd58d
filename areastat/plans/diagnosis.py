"""Pipeline building the tables on women's care work and the headline figures from all four sources."""

from pyspark.sql import DataFrame, SparkSession

from areastat.census.areas import at_level
from areastat.concurrency import map_concurrently
from areastat.plans.study import Study
from areastat.publishing import catalog
from areastat.publishing.store import as_indicator
from areastat.reports.headlines import headline_figures

TABLES = (
    catalog.TRACT_SUPPORT_ACCESS,
    catalog.AREA_CARE_LOAD,
    catalog.TIME_USE_GENDER_GAP,
    catalog.DOUBLE_WORKDAY,
    catalog.CARER_SURVEY_THEMES,
    catalog.WOMEN_CARE_BY_GROUP,
)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write six tables and the headline figures derived from them as CSV, and return the figures."""
    study = Study.open(spark, input_dir)

    def write_table(df: DataFrame, spec: catalog.TableSpec) -> DataFrame:
        table = as_indicator(df, spec)
        table.write_csv(output_dir)
        return table.frame

    output_dfs = map_concurrently(
        spark, lambda spec: write_table(getattr(study, spec.name), spec), TABLES
    )
    support_access, care_loads, gender_gap, double_workday, themes, _ = output_dfs
    figures = headline_figures(
        gender_gap,
        double_workday,
        at_level(care_loads, "state"),
        at_level(care_loads, "municipality"),
        support_access,
        themes,
    )
    return write_table(figures, catalog.HEADLINE_FIGURES)
