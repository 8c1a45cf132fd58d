"""Publishing jobs over a directory of input tables. Output defaults to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from areastat.concurrency import map_concurrently
from areastat.plans.study import Study
from areastat.publishing import downloads, layers, profile, selections
from areastat.publishing.catalog import TRACT_DOWNLOAD
from areastat.sources.documents import store_documents
from areastat.sources.tables import STATISTICAL_SOURCES
from areastat.workspace import make_scratch_path


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five statistical sources, flagging weight and geographic columns."""
    return profile.profile_columns(
        spark, Study.open(spark, data_dir).sources(*STATISTICAL_SOURCES)
    )


def facility_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the care facilities as map points, quarantine those that cannot be mapped, and return the points."""
    facilities_df = Study.open(spark, data_dir).care_facilities
    return layers.publish_facilities(
        facilities_df, output_dir or make_scratch_path(spark, "layers")
    ).points


def tract_layer_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write full and unsupported-only JSON tract layers per municipality, and return the extract index."""
    study = Study.open(spark, data_dir)
    target_dir = output_dir or make_scratch_path(spark, "layers")
    return layers.publish_tract_extracts(
        study.tract_support_access, study.populations("municipality"), target_dir
    )


def indicator_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export tract care loads as one sorted CSV file per state, and return the exported rows."""
    target_dir = output_dir or make_scratch_path(spark, "downloads")
    downloads.export_tract_loads(Study.open(spark, data_dir).tract_loads, target_dir)
    return downloads.read_downloads(spark, target_dir, TRACT_DOWNLOAD)


def facility_layer_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write full and support-only JSON facility extracts per state and municipality, and return them."""
    study = Study.open(spark, data_dir)
    target_dir = output_dir or make_scratch_path(spark, "layers")
    points_df = layers.publish_facilities(study.care_facilities, target_dir).points
    return layers.publish_facility_extracts(points_df, study.census_areas, target_dir)
