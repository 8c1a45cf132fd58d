"""Marketplace queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from areastat.concurrency import run_concurrently
from areastat.marketplace import (
    audit,
    confirmation,
    links,
    listings,
    matching,
    monitoring,
)
from areastat.plans.market import Market
from areastat.plans.study import Study
from areastat.workspace import make_scratch_path

# The end of the six-month period covered by the exports.
DEFAULT_AS_OF = date(2026, 6, 30)


def match_top_services(
    spark: SparkSession, data_dir: str, limit: int = matching.DEFAULT_LIMIT
) -> DataFrame:
    """Return the top ``limit`` services for each open request, excluding pairs that already have a decision."""
    market = Market.open(spark, data_dir)
    return matching.get_top_services(
        *market.together("requests", "zoned_services", "decisions"), limit
    )


def match_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate services for each open request, to identify requests with no nearby match."""
    market = Market.open(spark, data_dir)
    return matching.count_candidates(
        *market.together("requests", "zoned_services", "decisions")
    )


def match_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the match of each decided request-service pair by type, zone, price and schedule."""
    market = Market.open(spark, data_dir)
    return matching.explain_matches(
        *market.together("decisions", "requests", "zoned_services")
    )


def request_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's zone in the census and flag requests from priority tracts."""
    study = Study.open(spark, data_dir)
    return listings.look_up_request_zones(
        Market.open(spark, data_dir).requests, study.tracts, study.tract_support_access
    )


def link_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours worked, agreed rate, amount due and payment state of each link."""
    return Market.open(spark, data_dir).ledger.select(*links.LEDGER_COLUMNS)


def hours_confirmation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Store the logged hours, confirm the work done on accepted links by ``as_of``, and return the stored table."""
    market = Market.open(spark, data_dir)
    table = confirmation.get_hours_table(
        spark, f"{output_dir or make_scratch_path(spark, 'marketplace')}/hours"
    )
    confirmation.insert_new_entries(table, market.hours)
    confirmation.confirm_completed_hours(table, market.decisions, as_of)
    return table.read()


def link_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's progress through its six steps, from each party's perspective."""
    market = Market.open(spark, data_dir)
    return links.build_timeline(*market.together("ledger", "follow_ups"))


def link_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link and party with the current step, ledger, check-ins and that party's rating."""
    market = Market.open(spark, data_dir)
    return links.build_overview(*market.together("ledger", "follow_ups"))


def link_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sent and received links, newest first, with the other party's contact once accepted."""
    market = Market.open(spark, data_dir)
    return links.build_inboxes(*market.together("links", "users"))


def user_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services and requests published by each user."""
    market = Market.open(spark, data_dir)
    return listings.collect_listings_by_user(
        *market.together("users", "services", "requests")
    )


def marketplace_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that violate the application's state, ownership and uniqueness rules."""
    market = Market.open(spark, data_dir)
    return audit.find_rule_violations(
        *market.together("decisions", "requests", "services", "hours", "follow_ups")
    )


def marketplace_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each export that fail its ID, state, type and range constraints."""
    return audit.build_constraint_report(
        Market.open(spark, data_dir).sources(*audit.CONSTRAINTS)
    )


def programme_monitoring(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly active families vs. break-even, care hours, link rate, carers and incidents per municipality."""
    market = Market.open(spark, data_dir)
    study = Study.open(spark, data_dir)
    requests = monitoring.with_municipality_key(
        market.requests, study.populations("municipality")
    )
    activity_dfs = market.together("decisions", "services", "hours", "follow_ups")
    monthly_metrics, appraisal = run_concurrently(
        spark,
        lambda: monitoring.compute_monthly_metrics(requests, *activity_dfs, as_of),
        lambda: study.zone_programme_appraisal,
    )
    return monitoring.with_break_even(monthly_metrics, appraisal)
