"""Business directory queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.directory import audit, centroids, facilities
from areastat.plans.study import Study


def care_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest edition's care facilities, classified, typed and checked against the census."""
    return Study.open(spark, data_dir).care_facilities


def facility_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count care facilities by type and sector, per state and nationally, with totals."""
    return facilities.build_crosstab(Study.open(spark, data_dir).facilities)


def facility_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff size distribution and share of small facilities per state and facility type."""
    return facilities.compute_size_profile(Study.open(spark, data_dir).facilities)


def municipality_facility_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each municipality's care facilities by type and sector, ranking support types first."""
    return facilities.compute_municipality_mix(Study.open(spark, data_dir).facilities)


def tract_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tract's centroid as the exact median coordinates of all its establishments."""
    return Study.open(spark, data_dir).centres


def tract_centroids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tract centroids using approximate medians, in one pass over the latest edition."""
    return centroids.estimate_median_centroids(
        Study.open(spark, data_dir).latest_listings
    )


def directory_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments per edition that violate each rule on keys, codes and required values."""
    study = Study.open(spark, data_dir)
    return audit.count_rule_violations(study.listings, study.tracts)


def directory_distincts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct establishment and tract counts across all editions, per state and nationally."""
    return audit.estimate_distinct_counts(Study.open(spark, data_dir).listings)
