"""Hours, payments, progress and inboxes for the links between families and carers.

Hours and follow-ups are aggregated per link before any join, so links with many of them do not
cause join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literals, sums
from areastat.marketplace import exports
from areastat.marketplace.exports import (
    ACCEPTED,
    IS_CHECK_IN,
    IS_RATING,
    PROBLEM,
    REJECTED,
)
from areastat.marketplace.rules import AGREED_RATE
from areastat.operators.ordered import with_row_number
from areastat.operators.reshape import to_long
from areastat.workspace import materialize

LEDGER_COLUMNS = (
    "link_id",
    "entries",
    "confirmed_entries",
    "total_hours",
    "agreed_rate",
    "amount_due",
    "payment_state",
)

# The steps of a link in order, each with its completion condition, evaluated per party.
STEPS = {
    "request": "true",
    "answer": f"link_state = '{ACCEPTED}'",
    "meeting": "entries > 0",
    "payment": "payment_state = 'paid'",
    "check_in": "check_ins > 0",
    "rating": "rated",
}


def join_link_details(
    decisions: DataFrame, requests: DataFrame, services: DataFrame
) -> DataFrame:
    """Join links to their request and service, dropping links where either is missing."""
    return (
        exports.links(decisions)
        .join(requests, "request_id")
        .join(services, "service_id")
    )


def with_ledger(links: DataFrame, hours: DataFrame) -> DataFrame:
    """Add each link's logged hours, agreed rate, amount due and payment state."""
    hours_by_link = hours.groupBy("link_id").agg(
        F.expr("count(*) AS entries"),
        F.expr("count_if(confirmed) AS confirmed_entries"),
        F.expr("sum(hours) AS total_hours"),
    )
    return (
        links.join(hours_by_link, "link_id", "left")
        .fillna(0, hours_by_link.columns[1:])
        .selectExpr("*", f"{AGREED_RATE} AS agreed_rate")
        .selectExpr(
            "*",
            "total_hours * agreed_rate AS amount_due",
            """CASE WHEN entries = 0 THEN 'no_hours' WHEN confirmed_entries = entries THEN 'paid'
                    ELSE 'to_confirm' END AS payment_state""",
        )
    )


def _link_progress(ledger: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Return one row per link and side, with completion flags (``met``) and the ``current`` step number (0 if none)."""
    first_score = f"min_by(score, IF({IS_RATING}, follow_up_id, NULL)) AS own_score"
    by_author = materialize(
        follow_ups.groupBy("link_id", F.expr("author_id AS user_id")).agg(
            F.expr(f"count_if({IS_CHECK_IN}) AS check_ins"),
            F.expr(f"count_if(kind = '{PROBLEM}') AS problems"),
            F.expr(f"bool_or({IS_RATING}) AS rated"),
            F.expr(first_score),
        )
    )
    check_ins = by_author.groupBy("link_id").agg(*sums("check_ins", "problems"))
    ratings = by_author.where("rated").select(
        "link_id", "user_id", "rated", "own_score"
    )
    parties = {"requester": ["requester_id"], "carer": ["carer_id"]}
    return (
        to_long(
            ledger.join(check_ins, "link_id", "left"),
            ["*"],
            ("side", "user_id"),
            parties,
        )
        .join(ratings, ["link_id", "user_id"], "left")
        .fillna({"check_ins": 0, "problems": 0, "rated": False})
        .selectExpr("*", f"array({', '.join(STEPS.values())}) AS met")
        .selectExpr(
            "*",
            f"IF(link_state = '{REJECTED}', 0, int(array_position(met, false))) AS current",
        )
    )


def build_timeline(ledger: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Return the status of each step per link and party: done, current (the first incomplete step) or pending."""
    steps = _link_progress(ledger, follow_ups).selectExpr(
        "link_id", "side", "current", "posexplode(met) AS (index, done)"
    )
    return steps.selectExpr(
        "link_id",
        "side",
        f"array({literals(STEPS)})[index] AS step",
        "index + 1 AS step_order",
        "CASE WHEN done THEN 'done' WHEN index + 1 = current THEN 'current' ELSE 'pending' END AS status",
    )


def build_overview(ledger: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """Return one row per link and party with the current step, payment, check-ins and that party's first rating."""
    return _link_progress(ledger, follow_ups).selectExpr(
        "link_id",
        "side",
        "user_id",
        "link_state",
        f"get(array({literals(STEPS)}), current - 1) AS current_step",
        "size(array_remove(met, false)) AS steps_done",
        "total_hours",
        "amount_due",
        "payment_state",
        "check_ins",
        "problems",
        "own_score",
    )


def build_inboxes(links: DataFrame, users: DataFrame) -> DataFrame:
    """List each user's sent and received links, newest first. The other party's contact is null until acceptance."""
    boxes = {
        "sent": ("requester_id", "carer_id"),
        "received": ("carer_id", "requester_id"),
    }
    entries = to_long(
        links,
        ["link_id", "link_state", "offered_type AS care_type"],
        ("box", "user_id", "other_id"),
        boxes,
    )
    counterparties = users.selectExpr(
        "user_id AS other_id", "name AS other_name", "email"
    )
    return (
        with_row_number(entries, ["user_id", "box"], [F.desc("link_id")], "list_order")
        .join(counterparties, "other_id", "left")
        .selectExpr(
            "link_id",
            "box",
            "user_id",
            "list_order",
            "link_state",
            "care_type",
            "other_name",
            f"IF(link_state = '{ACCEPTED}', email, NULL) AS contact",
        )
    )
