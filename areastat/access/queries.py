"""Care access queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.access import summaries, tracts
from areastat.directory.centroids import located_tracts
from areastat.plans.study import Study


def municipality_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return children per childcare centre and elders per facility for each municipality."""
    return Study.open(spark, data_dir).municipality_supply_demand


def census_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's population share in urban tracts and the share of those tracts with coordinates."""
    study = Study.open(spark, data_dir)
    return summaries.compute_census_coverage(
        study.populations("municipality"),
        study.tracts,
        located_tracts(study.latest_listings),
    )


def tract_care_deserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count childcare and elder care facilities within 1 km of each tract and flag high-demand tracts with none."""
    study = Study.open(spark, data_dir)
    return tracts.flag_care_deserts(
        *study.together("tracts", "centres", "support_grid")
    )


def tract_support_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count support facilities within 1 km of each analysed tract and flag high-care-load tracts with none."""
    study = Study.open(spark, data_dir)
    return tracts.compute_support_access(
        *study.together("tract_loads", "centres", "support_grid")
    )


def desert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care desert counts and the affected population by municipality."""
    study = Study.open(spark, data_dir)
    return summaries.aggregate_deserts_by_municipality(
        study.tract_care_deserts, study.populations("municipality")
    )


def access_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's variance in care access into between- and within-municipality components."""
    return summaries.decompose_access_variance(
        Study.open(spark, data_dir).tract_care_deserts
    )


def access_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise facility counts within 1 km by state: mean, dispersion, quartiles and tracts with no facility."""
    return summaries.compute_access_distribution(
        Study.open(spark, data_dir).tract_care_deserts
    )


def support_gap_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracts and women at each funnel stage, from analysed to unsupported, by state and municipality."""
    return summaries.funnel(Study.open(spark, data_dir).tract_support_access)


def load_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure care load inequality across the tracts of each state and municipality."""
    return summaries.compute_care_load_spread(
        Study.open(spark, data_dir).tract_support_access
    )


def load_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tract care load histogram for each state and municipality, using state-wide bins."""
    return summaries.build_care_load_histogram(
        Study.open(spark, data_dir).tract_support_access
    )


def unsupported_tract_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unsupported tracts by number of resident women and include their cumulative share."""
    return summaries.rank_unsupported_tracts(
        Study.open(spark, data_dir).tract_support_access
    )
