"""Valuation, capital requirements and review outcome for each scenario.

Scenario inputs come from ``cash_flow.build_assumptions``. Results are selected from one wide
aggregation, and Spark's column pruning skips the unused aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.appraisal.cash_flow import (
    HOURLY_COST,
    present_value_expr,
    build_monthly_projection,
)
from areastat.operators.rate_of_return import internal_rate_of_return

APPRAISAL_COLUMNS = (
    "npv",
    "net_profit",
    "payback_month",
    "discounted_payback_month",
    "max_deficit",
    "steady_families",
    "steady_hours",
    "steady_carers",
    "margin",
    "break_even_hours",
    "break_even_families",
    "investment",
    "operating_capital",
    "contingency",
    "capital_total",
)
REVIEW_COLUMNS = (
    "review_families",
    "required_families",
    "closes",
    "npv_with_review",
    "net_profit_with_review",
)
RETURN_COLUMNS = ("monthly_irr", "annual_irr_pct")


def totals(scenarios: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate the monthly projection to one row per scenario, with its assumptions and any ``extra_aggs``."""

    def value_at_month_expr(month: str, value: str) -> str:
        return f"max(IF(month_number = {month}, {value}, NULL))"

    steady_state_cols = ("families", "hours", "carers", "fixed_cost")
    agg_exprs = [
        *(
            f"first({name}) AS {name}"
            for name in scenarios.columns
            if name != "scenario_id"
        ),
        f"sum({present_value_expr('flow')}) AS npv",
        f"sum({present_value_expr('hours')}) AS discounted_hours",
        "sum(flow) AS net_profit",
        "min(IF(month_number > 0 AND cumulative >= 0, month_number, NULL)) AS payback_month",
        "min(IF(month_number > 0 AND discounted_cumulative >= 0, month_number, NULL)) AS discounted_payback_month",
        "-min(cumulative) AS max_deficit",
        *(
            f"{value_at_month_expr('horizon_months', name)} AS steady_{name}"
            for name in steady_state_cols
        ),
        *(
            f"{value_at_month_expr('review_month', name)} AS review_{name}"
            for name in ("families", "fixed_cost")
        ),
        f"{value_at_month_expr('1', 'fixed_cost + variable_cost')} AS first_month_cost",
        "sum(IF(month_number <= review_month, flow, 0)) AS profit_to_review",
        f"sum(IF(month_number <= review_month, {present_value_expr('flow')}, 0)) AS npv_to_review",
        "sort_array(collect_list(struct(month_number, flow))).flow AS flows",
        *extra_aggs,
    ]
    return (
        build_monthly_projection(scenarios)
        .groupBy("scenario_id")
        .agg(*map(F.expr, agg_exprs))
    )


def with_break_even(scenario_totals: DataFrame) -> DataFrame:
    """Add the hourly margin, break-even demand and a ``closes`` flag for scenarios that fail the review."""
    return (
        scenario_totals.selectExpr(
            "*", f"copayment + subsidy - {HOURLY_COST} AS margin"
        )
        .selectExpr(
            "*", "IF(margin > 0, steady_fixed_cost / margin, NULL) AS break_even_hours"
        )
        .selectExpr(
            "*",
            "try_divide(break_even_hours, family_hours * 52 / 12) AS break_even_families",
        )
        .selectExpr(
            "*", "review_share_of_break_even * break_even_families AS required_families"
        )
        .selectExpr(
            "*", "coalesce(review_families < required_families, true) AS closes"
        )
    )


def compute_outcomes(scenarios: DataFrame) -> DataFrame:
    """Return one row per scenario with its assumptions and all appraisal, review and IRR columns.

    A scenario that closes keeps its cash flows through the review month and incurs closing costs the next month.
    """
    closing_cost = "closing_cost_months * review_fixed_cost"
    return (
        with_break_even(totals(scenarios))
        .withColumn("monthly_irr", internal_rate_of_return("flows"))
        .selectExpr(
            "*",
            "100 * (pow(1 + monthly_irr, 12) - 1) AS annual_irr_pct",
            f"IF(closes, npv_to_review - {present_value_expr(closing_cost, 'review_month + 1')}, npv) AS npv_with_review",
            f"IF(closes, profit_to_review - {closing_cost}, net_profit) AS net_profit_with_review",
            "operating_capital_months * first_month_cost AS operating_capital",
        )
        .selectExpr(
            "*", "contingency_share * (investment + operating_capital) AS contingency"
        )
        .selectExpr(
            "*", "investment + operating_capital + contingency AS capital_total"
        )
    )


def compute_expected_values(scenario_outcomes: DataFrame) -> DataFrame:
    """Compute each plan's expected NPV. Probabilities are not normalised, and any null one makes the result null."""
    has_all_probabilities = "count(probability) = count(*)"
    return scenario_outcomes.groupBy("plan_id").agg(
        F.expr("count(*) AS scenario_count"),
        F.expr("coalesce(sum(probability), 0D) AS probability_total"),
        F.expr(
            f"IF({has_all_probabilities}, sum(probability * npv), NULL) AS expected_npv"
        ),
        F.expr(
            f"IF({has_all_probabilities}, sum(probability * npv_with_review), NULL) AS expected_npv_with_review"
        ),
    )
