"""Report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from areastat.access import summaries
from areastat.concurrency import run_concurrently
from areastat.directory.facilities import compute_municipality_mix
from areastat.plans.study import Study
from areastat.reports import findings, municipalities, profiles
from areastat.sources.documents import store_documents
from areastat.workspace import materialize, make_scratch_path


def municipality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published municipality summary: census care load, unsupported tracts and facility pressure."""
    return Study.open(spark, data_dir).municipality_summary


def municipality_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities within their state on eleven indicators, with ties, extreme flags and the state median."""
    return municipalities.rank_within_state(
        Study.open(spark, data_dir).municipality_summary
    )


def state_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state-level benchmarks that municipalities are compared against."""
    return Study.open(spark, data_dir).state_context


def municipality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the concentration of unsupported tracts and the range of facility pressure in each state."""
    return municipalities.compare_within_state(
        Study.open(spark, data_dir).municipality_summary
    )


def double_pressure_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag municipalities where both care load and childcare pressure exceed the state median."""
    return municipalities.double_pressure(
        Study.open(spark, data_dir).municipality_summary
    )


def municipality_indicator_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each state's municipalities for every indicator chart, with the state value or median as reference line."""
    study = Study.open(spark, data_dir)
    return municipalities.indicator_rankings(
        study.municipality_summary, study.state_context
    )


def municipality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for each municipality's report, with highlighted findings ranked first."""
    study = Study.open(spark, data_dir)
    ranks_df = municipalities.rank_within_state(study.municipality_summary)
    return profiles.findings(
        ranks_df, summaries.compute_care_load_spread(study.tract_support_access)
    )


def municipality_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested JSON profile per municipality, and return the stored documents."""
    study = Study.open(spark, data_dir)
    ranks_df, spread_df = run_concurrently(
        spark,
        lambda: materialize(
            municipalities.rank_within_state(study.municipality_summary)
        ),
        lambda: materialize(
            summaries.compute_care_load_spread(study.tract_support_access)
        ),
    )
    funnel_df = summaries.funnel(study.tract_support_access)
    mix_df = compute_municipality_mix(study.stored_facilities)
    documents_df = profiles.build_municipality_documents(
        study.municipality_summary,
        study.care_load("state"),
        ranks_df,
        spread_df,
        funnel_df,
        mix_df,
    )
    return store_documents(
        documents_df,
        f"{output_dir or make_scratch_path(spark, 'reports')}/municipality_profiles",
    )


def territory_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per state and municipality with its tract funnel and care load deciles and histogram."""
    access_df = Study.open(spark, data_dir).tract_support_access
    return profiles.build_territory_documents(
        summaries.compute_care_load_spread(access_df),
        summaries.funnel(access_df),
        summaries.build_sparse_histogram(access_df),
    )


def state_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's headline findings on women's care work. Small-sample estimates never rank first."""
    study = Study.open(spark, data_dir)
    return findings.state_findings(
        study.time_use_gender_gap,
        study.double_workday,
        study.women_care_by_group,
        study.time_use_activity_table,
    )


def national_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national headline findings from both surveys, each with its source."""
    study = Study.open(spark, data_dir)
    return findings.national_findings(
        study.time_use_activity_table, study.carer_survey_themes
    )
