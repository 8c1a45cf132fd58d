"""The four end-to-end jobs. Each reads a folder of input tables and writes to the shared folder by default."""

from pyspark.sql import DataFrame, SparkSession

from areastat.plans import decision, diagnosis, exploration, warehouse
from areastat.workspace import make_scratch_path


def source_exploration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the curated files on care supply, demand and access, and return a summary per state."""
    return exploration.run(
        spark, data_dir, output_dir or make_scratch_path(spark, "exploration")
    )


def care_diagnosis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the files on women's care work, and return the headline figures with unit, level and source."""
    return diagnosis.run(
        spark, data_dir, output_dir or make_scratch_path(spark, "diagnosis")
    )


def decision_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write history, forecasts, model, tract estimates and appraisal, and return a decision summary per state."""
    return decision.run(
        spark, data_dir, output_dir or make_scratch_path(spark, "decision")
    )


def warehouse_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw, curated and indicator layers, and return the reconciliation report for the load."""
    return warehouse.run(
        spark, data_dir, output_dir or make_scratch_path(spark, "warehouse")
    )
