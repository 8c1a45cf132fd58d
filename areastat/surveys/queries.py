"""Survey queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.plans.study import Study
from areastat.surveys import carers, microdata, time_use


def time_use_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted participation and weekly hours in four care activities by sex, per state and nationally."""
    return Study.open(spark, data_dir).time_use_activity_table


def time_use_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's and men's hours in six unpaid activities for each state."""
    return Study.open(spark, data_dir).time_use_gender_gap


def double_workday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and unpaid weekly hours for employed women and men per state, with the gap in unpaid hours."""
    return Study.open(spark, data_dir).double_workday


def women_care_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return women's care hours per state by age group and by activity status, flagging small samples."""
    return Study.open(spark, data_dir).women_care_by_group


def total_work_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare national total work hours with the published figures to validate the weighting."""
    return time_use.benchmark_total_work(Study.open(spark, data_dir).respondents)


def survey_design_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return design-based standard errors and coefficients of variation for mean care hours."""
    return time_use.estimate_care_hours_errors(Study.open(spark, data_dir).respondents)


def carer_survey_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise women carers' answers on service search, reasons, preferences and willingness to care for pay."""
    return Study.open(spark, data_dir).carer_survey_themes


def carer_theme_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per carer survey theme, with its base population and ordered answers."""
    return carers.build_theme_report(Study.open(spark, data_dir).carer_survey_themes)


def carer_population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the carer population, its weighted median age and the number willing to care for pay."""
    return carers.build_population_profile(Study.open(spark, data_dir).carers)


def carer_activity_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of carers' main activities by sex."""
    return carers.compute_activity_by_sex(Study.open(spark, data_dir).carers)


def household_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the roster to one row per household, with care needs, size, female-head flag and weight."""
    return microdata.households(Study.open(spark, data_dir).source("household_members"))
