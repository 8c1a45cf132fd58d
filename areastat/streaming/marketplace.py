"""Streaming jobs that maintain the marketplace's hours, suggestions and problem report tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areastat.functions.expressions import sums
from areastat.functions.periods import utc_week_start
from areastat.marketplace import exports
from areastat.marketplace.exports import ACCEPTED, IS_CHECK_IN, IS_RATING, PROBLEM
from areastat.marketplace.matching import ServiceFinder
from areastat.operators.joins import hint_join_by_size
from areastat.plans.market import Market
from areastat.sources.files import get_input_files_fingerprint
from areastat.sources.versioned import AdditiveTable, VersionedTable
from areastat.streaming.copies import deduplicate_within_batches
from areastat.streaming.sink import start_versioned_sink
from areastat.workspace import materialize

# Loads the current state of the marketplace tables on each call.
MarketFactory = Callable[[], Market]


def get_link_hours_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of total hours, with one row per link and work month."""
    schema = """link_id bigint, work_month date, entries bigint, total_hours bigint, unconfirmed_hours bigint,
                last_logged_at timestamp"""
    return VersionedTable(spark, path, schema, key=("link_id", "work_month"))


def start_link_hours_stream(
    work_hours_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains running totals of logged and unconfirmed hours per link and month."""
    totals_df = (
        exports.hours(deduplicate_within_batches(work_hours_df))
        .groupBy("link_id", F.expr("trunc(work_date, 'month') AS work_month"))
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("sum(hours) AS total_hours"),
            F.expr("sum(IF(confirmed, 0, hours)) AS unconfirmed_hours"),
            F.expr("max(logged_at) AS last_logged_at"),
        )
    )
    return start_versioned_sink(
        totals_df, get_link_hours_table(work_hours_df.sparkSession, path), every
    )


def get_suggestions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the suggestions table, with one row per request."""
    return VersionedTable(
        spark, path, "request_id bigint, service_id bigint, score int"
    )


class RefreshingServiceFinder:
    """A cached ``ServiceFinder`` that is rebuilt whenever the service or user input files change."""

    def __init__(self, market_factory: MarketFactory):
        self._open_market = market_factory
        self._stamp, self._finder = None, None

    def best_for(self, requests_df: DataFrame) -> DataFrame:
        services_df = self._open_market().zoned_services
        fingerprint = get_input_files_fingerprint(services_df)
        if fingerprint is None or fingerprint != self._stamp:
            self._stamp, self._finder = fingerprint, ServiceFinder(services_df)
        return self._finder.best_for(requests_df)


def start_suggestions_stream(
    requests_df: DataFrame,
    finder: ServiceFinder | RefreshingServiceFinder,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends the best-matching service for each incoming request."""
    table = get_suggestions_table(requests_df.sparkSession, path)
    return start_versioned_sink(
        exports.requests(requests_df), table, every, finder.best_for
    )


def get_problem_reports_table(spark: SparkSession, path: str) -> AdditiveTable:
    """Return the table of weekly counts and rating totals, with one row per carer and week."""
    schema = "carer_id bigint, week_start date, check_ins bigint, problems bigint, ratings bigint, points bigint"
    return AdditiveTable(spark, path, schema, key=("carer_id", "week_start"))


def read_weekly_reports(spark: SparkSession, path: str) -> DataFrame:
    """Return the check-in, problem and rating counts and the mean rating per carer and week."""
    weekly_df = get_problem_reports_table(spark, path).read()
    return weekly_df.selectExpr(
        "* EXCEPT (points)", "try_divide(points, ratings) AS mean_rating"
    )


def start_problem_reports_stream(
    follow_ups_df: DataFrame,
    market_factory: MarketFactory,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates each carer's weekly check-ins, problems and ratings, excluding self-ratings.

    Links are reloaded for every micro-batch, so a follow-up counts only if its link is accepted at processing time.
    """
    deduplicated_df = exports.follow_ups(
        deduplicate_within_batches(follow_ups_df.drop("nota"))
    )
    table = get_problem_reports_table(follow_ups_df.sparkSession, path)
    return start_versioned_sink(
        deduplicated_df,
        table,
        every,
        lambda df: _compute_weekly_increments(df, market_factory()),
    )


def _compute_weekly_increments(batch_df: DataFrame, market: Market) -> DataFrame:
    """Compute a micro-batch's weekly increments per carer, pre-aggregating before joining to links and services."""
    aggregated_df = materialize(
        batch_df.groupBy(
            "link_id", "author_id", utc_week_start("written_at").alias("week_start")
        ).agg(
            F.expr(f"count_if({IS_CHECK_IN}) AS check_ins"),
            F.expr(f"count_if(kind = '{PROBLEM}') AS problems"),
            F.expr(f"count(IF({IS_RATING}, score, NULL)) AS ratings"),
            F.expr(f"coalesce(sum(IF({IS_RATING}, score, NULL)), 0) AS points"),
        )
    )
    row_count = aggregated_df.count()
    decisions_df, services_df = market.together("decisions", "services")
    accepted_df = (
        exports.links(decisions_df)
        .where(f"link_state = '{ACCEPTED}'")
        .select("link_id", "service_id")
    )
    rating_aggs = (
        F.expr(f"sum(IF(author_id != carer_id, {name}, 0)) AS {name}")
        for name in ("ratings", "points")
    )
    return (
        services_df.join(
            hint_join_by_size(
                accepted_df.join(
                    hint_join_by_size(aggregated_df, row_count), "link_id"
                ),
                row_count,
            ),
            "service_id",
        )
        .groupBy("carer_id", "week_start")
        .agg(*sums("check_ins", "problems"), *rating_aggs)
    )
