"""Census queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.census import areas
from areastat.plans.study import Study


def census_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed counts for every state, municipality and tract, with suppressed values as null."""
    return Study.open(spark, data_dir).census_areas


def area_care_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care load per 100 working-age women, and related shares, for every state, municipality and tract."""
    return Study.open(spark, data_dir).area_care_load


def census_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracts with suppressed or missing values, per state and census measure."""
    return areas.summarise_suppression(Study.open(spark, data_dir).source("census"))


def load_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tract care load percentiles, including the high-load threshold, per state and nationally."""
    return areas.estimate_care_load_percentiles(Study.open(spark, data_dir).tract_loads)
