"""Monthly programme monitoring: whether each municipality has enough active families to break even.

Hours and follow-ups are pre-aggregated by link and month before they are joined to the links, and every metric is a
sum over those rows. This avoids task skew from high-volume links and large municipalities.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import sums
from areastat.functions.periods import utc_month_start
from areastat.functions.territory import extract_municipality_key
from areastat.marketplace.exports import ACCEPTED, PROBLEM
from areastat.marketplace.links import join_link_details
from areastat.operators.joins import flag_key_exists
from areastat.operators.reshape import expand_rows
from areastat.workspace import materialize

UNKNOWN_MUNICIPALITY = "unknown"

_KEY = ("municipality_key", "month_start")
_COUNTS = (
    "requests",
    "care_hours",
    "active_families",
    "active_carers",
    "carers_lost",
    "incidents",
)


def with_municipality_key(requests: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``municipality_key`` from the request zone's prefix, or 'unknown' if the key is not in the census."""
    keyed_requests = requests.withColumn(
        "municipality_key", extract_municipality_key("request_zone")
    )
    return flag_key_exists(
        keyed_requests, municipalities, "municipality_key", "is_known"
    ).withColumn(
        "municipality_key",
        F.expr(f"IF(is_known, municipality_key, '{UNKNOWN_MUNICIPALITY}')"),
    )


def compute_monthly_metrics(
    requests: DataFrame,
    decisions: DataFrame,
    services: DataFrame,
    hours: DataFrame,
    follow_ups: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate demand, care, carer and incident metrics by municipality and month, up to ``as_of``.

    Months with no activity are omitted. ``requests`` must come from ``with_municipality_key``, and each accepted link
    is attributed to its request's municipality. ``link_rate`` is the share of the month's requests that were ever
    linked. A carer counts as lost in a month with no hours if they logged hours in the previous month.
    """
    accepted = join_link_details(decisions, requests, services).where(
        f"link_state = '{ACCEPTED}'"
    )
    links = materialize(
        accepted.select(
            "link_id", "request_id", "municipality_key", "requester_id", "carer_id"
        )
    )
    monthly_hours = hours.groupBy(
        "link_id", F.expr("trunc(work_date, 'month') AS month_start")
    ).agg(*sums("hours"))
    link_hours = materialize(monthly_hours.join(links, "link_id"))

    demand = flag_key_exists(
        requests, links.select("request_id").distinct(), "request_id", "is_linked"
    ).select(
        "municipality_key",
        utc_month_start("requested_at").alias("month_start"),
        F.expr("1 AS requests"),
        F.expr("int(is_linked) AS linked"),
    )
    families = link_hours.groupBy(*_KEY, "requester_id").agg(
        F.expr("sum(hours) AS care_hours"), F.expr("1 AS active_families")
    )
    current_and_next_month = [("month_start", "1"), ("add_months(month_start, 1)", "0")]
    carers = (
        expand_rows(
            link_hours,
            ["municipality_key", "carer_id"],
            ("month_start", "active"),
            current_and_next_month,
        )
        .groupBy(*_KEY, "carer_id")
        .agg(
            F.expr("max(active) AS active_carers"),
            F.expr("1 - max(active) AS carers_lost"),
        )
    )
    incidents = (
        follow_ups.where(f"kind = '{PROBLEM}'")
        .groupBy("link_id", utc_month_start("written_at").alias("month_start"))
        .agg(F.expr("count(*) AS incidents"))
        .join(links, "link_id")
    )
    metric_dfs = (demand, families, carers, incidents)
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .where(F.col("month_start") <= as_of)
        .groupBy(*_KEY)
        .agg(*sums(*_COUNTS, "linked"))
        .fillna(0)
        .where(f"greatest({', '.join(_COUNTS)}) > 0")
        .selectExpr(
            *_KEY, "requests", "try_divide(linked, requests) AS link_rate", *_COUNTS[1:]
        )
    )


def with_break_even(monthly_metrics: DataFrame, appraisal: DataFrame) -> DataFrame:
    """Add the municipality's break-even family count under the realistic scenario, and flag whether it is met."""
    break_even_rows = appraisal.where(
        "scenario = 'realistic' AND indicator = 'break_even_families'"
    )
    targets = break_even_rows.selectExpr(
        "municipality_key", "value AS break_even_families"
    )
    return monthly_metrics.join(targets, "municipality_key", "left").selectExpr(
        "*", "active_families >= break_even_families AS at_break_even"
    )
