"""Participation rates and hours of unpaid work. Results are unrounded unless documented otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.expressions import bucketize, literal, sums
from areastat.functions.rounding import round_half_even, round_off_noise
from areastat.functions.territory import explode_scopes
from areastat.functions.weighted import weighted_mean, weighted_percent
from areastat.operators.reshape import to_long
from areastat.operators.sampling_design import mean_with_design_error
from areastat.surveys.microdata import (
    ALL_CARE,
    ALL_WORK,
    CARE_0_5,
    CARE_6_14,
    CARE_60_UP,
    HOUSEWORK,
    PAID_WORK,
    SPECIAL_CARE,
)
from areastat.workspace import materialize

CARE_ACTIVITIES = (ALL_CARE, CARE_0_5, CARE_60_UP, SPECIAL_CARE)
UNPAID_ACTIVITIES = (ALL_CARE, CARE_0_5, CARE_6_14, CARE_60_UP, SPECIAL_CARE, HOUSEWORK)

# Sample sizes below which an estimate is flagged.
MIN_PRECISE_PARTICIPANTS = 100
MIN_RELIABLE_RESPONDENTS = 60

AGE_EDGES = (11, 17, 29, 44, 59, 120)
AGE_GROUPS = ("12-17", "18-29", "30-44", "45-59", "60+")

# National weekly hours of total work, as published by the statistical office.
PUBLISHED_TOTAL_WORK = {"all": 59.6, "women": 61.1, "men": 58.0}

_SUM_COLUMNS = ("weight", "participants", "participant_weight", "weighted_hours")


def _aggregate_participation(
    respondents: DataFrame, activities: Sequence[str]
) -> DataFrame:
    """Compute participation and hours totals by state, sex and activity. The totals are additive across states."""
    activity_exprs = [
        f"""struct(count_if({activity} > 0) AS participants,
                   sum(IF({activity} > 0, weight, 0)) AS participant_weight,
                   sum(IF({activity} > 0, weight * {activity}, 0)) AS weighted_hours) AS {activity}"""
        for activity in activities
    ]
    wide_df = (
        respondents.where("sex IS NOT NULL")
        .groupBy("state_key", "sex")
        .agg(F.expr("sum(weight) AS weight"), *map(F.expr, activity_exprs))
    )
    unpivot_exprs = {
        activity: [f"{activity}.{name}" for name in _SUM_COLUMNS[1:]]
        for activity in activities
    }
    return to_long(
        wide_df,
        ["state_key", "sex", "weight"],
        ("activity", *_SUM_COLUMNS[1:]),
        unpivot_exprs,
    )


def activity_table(respondents: DataFrame) -> DataFrame:
    """Compute participation and weekly hours in care activities by sex, per state and nationally."""
    scope_totals = (
        _aggregate_participation(respondents, CARE_ACTIVITIES)
        .withColumn("scope", explode_scopes())
        .groupBy("scope", "sex", "activity")
        .agg(*sums(*_SUM_COLUMNS))
    )
    return scope_totals.selectExpr(
        "scope",
        "sex",
        "activity",
        "participants",
        f"participants < {MIN_PRECISE_PARTICIPANTS} AS low_precision",
        "100D * participant_weight / weight AS pct_doing",
        "try_divide(weighted_hours, participant_weight) AS hours",
        "weighted_hours / weight AS hours_per_person",
    )


def gender_gap(respondents: DataFrame) -> DataFrame:
    """Compare women's and men's hours for each state and unpaid activity.

    ``hours_ratio`` uses hours rounded to one decimal, so readers can reproduce it from the
    reported figures. ``burden_ratio`` also accounts for the participation rate of each sex.
    """
    metrics = _aggregate_participation(respondents, UNPAID_ACTIVITIES).selectExpr(
        "state_key",
        "activity",
        "sex",
        """struct(participants, 100D * participant_weight / weight AS pct,
                  try_divide(weighted_hours, participant_weight) AS hours,
                  weighted_hours / weight AS burden) AS figures""",
    )
    pivoted = (
        metrics.groupBy("state_key", "activity")
        .agg(
            *(
                F.expr(f"max(IF(sex = '{sex}', figures, NULL)) AS {sex}")
                for sex in ("women", "men")
            )
        )
        .where("women IS NOT NULL")
        .withColumns(
            {
                f"printed_{sex}": round_half_even(
                    round_off_noise(f"{sex}.hours"), precision=16
                )
                for sex in ("women", "men")
            }
        )
    )
    return pivoted.select(
        "state_key",
        "activity",
        F.expr("women.participants AS women_participants"),
        F.expr("women.pct AS pct_women"),
        F.expr("women.hours AS hours_women"),
        F.expr("men.hours AS hours_men"),
        round_half_even(
            "try_divide(printed_women, printed_men)", precision=4, scale=2
        ).alias("hours_ratio"),
        F.expr("try_divide(women.burden, men.burden) AS burden_ratio"),
    )


def double_workday(respondents: DataFrame) -> DataFrame:
    """Compute employed respondents' paid and unpaid weekly hours by state and sex, with the unpaid gender gap."""
    mean_hours = (
        respondents.where("status = 'employed' AND sex IS NOT NULL")
        .groupBy("state_key", "sex")
        .agg(
            F.expr("count(*) AS respondents"),
            weighted_mean(PAID_WORK).alias("market_hours"),
            weighted_mean(HOUSEWORK).alias("housework_hours"),
            weighted_mean(ALL_CARE).alias("care_hours"),
        )
        .selectExpr(
            "*",
            "housework_hours + care_hours AS unpaid_hours",
            "market_hours + housework_hours + care_hours AS total_hours",
        )
    )
    state_window = Window.partitionBy("state_key")
    women_hours, men_hours = (
        F.expr(f"max(IF(sex = '{sex}', unpaid_hours, NULL))").over(state_window)
        for sex in ("women", "men")
    )
    return mean_hours.withColumn("unpaid_gap", women_hours - men_hours)


def women_by_group(respondents: DataFrame) -> DataFrame:
    """Compute women's care hours per state, with separate breakdowns by age group and activity status."""
    women = respondents.where("sex = 'women'").withColumn(
        "age_group", bucketize("age", AGE_EDGES, AGE_GROUPS)
    )
    breakdowns = {"age": ["age_group"], "status": ["status"]}
    return (
        to_long(
            women,
            ["state_key", "weight", ALL_CARE],
            ("breakdown", "group_label"),
            breakdowns,
        )
        .where("group_label IS NOT NULL")
        .groupBy("state_key", "breakdown", "group_label")
        .agg(
            F.expr("count(*) AS respondents"),
            F.expr(f"count(*) >= {MIN_RELIABLE_RESPONDENTS} AS reliable"),
            weighted_mean(ALL_CARE).alias("hours"),
            weighted_percent(f"{ALL_CARE} > 0").alias("pct_caring"),
        )
    )


def benchmark_total_work(respondents: DataFrame) -> DataFrame:
    """Compare national total work hours with the published figures to validate the weighting."""
    aggregates = []
    for sex in PUBLISHED_TOTAL_WORK:
        participant_filter = (
            f"{ALL_WORK} > 0" if sex == "all" else f"{ALL_WORK} > 0 AND sex = '{sex}'"
        )
        aggregates.append(
            F.expr(f"count_if({participant_filter}) AS participants_{sex}")
        )
        aggregates.append(
            weighted_mean(ALL_WORK, where=participant_filter).alias(f"hours_{sex}")
        )
    unpivot_exprs = {
        sex: (f"participants_{sex}", f"hours_{sex}", literal(hours))
        for sex, hours in PUBLISHED_TOTAL_WORK.items()
    }
    return to_long(
        respondents.agg(*aggregates),
        [],
        ("sex", "participants", "hours", "published"),
        unpivot_exprs,
    ).selectExpr(
        "*",
        "hours - published AS difference",
        f"bround({round_off_noise('hours')}, 1) <=> published AS reproduced",
    )


def estimate_care_hours_errors(respondents: DataFrame) -> DataFrame:
    """Estimate mean care hours by sex, with standard errors under the stratified cluster design."""
    response_filter = f"sex IS NOT NULL AND {ALL_CARE} IS NOT NULL"
    cell_totals = materialize(
        respondents.groupBy("stratum", "sampling_unit", "state_key", "sex").agg(
            F.expr(f"count_if({response_filter}) AS respondents"),
            F.expr(f"sum(IF({response_filter}, weight, 0)) AS weight"),
            F.expr(
                f"sum(IF({response_filter}, weight * {ALL_CARE}, 0)) AS weighted_value"
            ),
        )
    )
    stratum_sizes = cell_totals.groupBy("stratum").agg(
        F.expr("count(DISTINCT sampling_unit) AS units")
    )
    unit_totals = (
        cell_totals.where("respondents > 0")
        .withColumn("scope", explode_scopes())
        .groupBy("scope", "sex", "stratum", "sampling_unit")
        .agg(*sums("respondents", "weight", "weighted_value"))
    )
    return mean_with_design_error(
        unit_totals, stratum_sizes, ["scope", "sex"]
    ).selectExpr(
        "scope",
        "sex",
        "respondents",
        "mean AS hours",
        "standard_error",
        "try_divide(100 * standard_error, mean) AS cv_pct",
    )
