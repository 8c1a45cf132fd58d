"""Carer survey aggregations. The survey is national only, so results must not be labelled with a subnational area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, recode, sums
from areastat.functions.rounding import round_off_noise
from areastat.functions.territory import NATIONAL
from areastat.operators.reshape import expand_rows
from areastat.operators.sampling_design import weighted_median
from areastat.sources.tables import REASON_COLUMNS
from areastat.workspace import materialize

# Answer codes for the main activity in the week before the interview.
MAIN_ACTIVITIES = {
    "1": "worked",
    "2": "absent_from_job",
    "3": "sought_work",
    "4": "retired",
    "5": "student",
    "6": "home",
    "7": "unable",
    "8": "other",
}

# Base population (weighted denominator) for each theme's percentages, in report order.
THEME_BASES = {
    "search": "women carers who said whether they searched for a service",
    "reasons": "women carers who did not search for a service",
    "preference": "women carers who named a preferred place of care",
    "willingness": "all women carers",
}

_SINGLE_CHOICE_QUESTIONS = {"search": "p6_42", "preference": "p6_46"}
_YES_NO_QUESTIONS = {
    "reasons": (REASON_COLUMNS, "p6_42 = '2'"),
    "willingness": (("p6_47", "p6_48"), "true"),
}


def compute_theme_percentages(carers: DataFrame) -> DataFrame:
    """Compute the weighted percentage of women carers per answer for search, reasons, preference and willingness.

    Each theme has its own base population, so percentages are not comparable across themes.
    Respondents can select multiple reasons, so those percentages may not sum to 100.
    """
    yes_no_columns = [
        name
        for question_columns, _ in _YES_NO_QUESTIONS.values()
        for name in question_columns
    ]
    response_weights = (
        carers.where("sex = 'women'")
        .groupBy(*_SINGLE_CHOICE_QUESTIONS.values())
        .agg(
            F.expr("sum(weight) AS weight"),
            *(
                F.expr(f"sum(IF({name} = '1', weight, 0)) AS {name}")
                for name in yes_no_columns
            ),
        )
    )
    answer_specs = [
        (theme, name, f"{name} IS NOT NULL", "weight", "true")
        for theme, name in _SINGLE_CHOICE_QUESTIONS.items()
    ]
    for theme, (question_columns, base_filter) in _YES_NO_QUESTIONS.items():
        answer_specs += [
            (theme, literal(name), base_filter, name, "false")
            for name in question_columns
        ]
    columns = ("theme", "category", "in_base", "chosen", "single")
    percentages = (
        expand_rows(
            response_weights,
            ["weight"],
            columns,
            [(literal(theme), *rest) for theme, *rest in answer_specs],
        )
        .where("in_base")
        .groupBy("theme", "category", "single")
        .agg(F.expr("sum(chosen) AS chosen"), F.expr("sum(weight) AS asked"))
        .selectExpr(
            "*",
            "IF(single, sum(asked) OVER (PARTITION BY theme), asked) AS base_weight",
        )
        .selectExpr(
            "theme", "category", "100D * chosen / base_weight AS pct", "base_weight"
        )
    )
    rank_window = Window.partitionBy("theme").orderBy(
        F.expr(round_off_noise("pct")).desc(), "category"
    )
    return percentages.withColumns(
        {
            "multiple_response": F.expr("theme = 'reasons'"),
            "list_order": F.row_number().over(rank_window),
            "geo_level": F.lit(NATIONAL),
        }
    )


def build_theme_report(theme_percentages: DataFrame) -> DataFrame:
    """Aggregate ``compute_theme_percentages`` output to one row per theme, with its base and ordered answers."""
    answers_expr = "transform(array_sort(collect_list(struct(list_order, category, pct))), a -> struct(a.category, a.pct))"
    report = theme_percentages.groupBy("theme", "multiple_response", "geo_level").agg(
        F.expr("max(base_weight) AS base_weight"), F.expr(f"{answers_expr} AS answers")
    )
    return report.select(
        "theme",
        recode(
            "theme", {theme: order for order, theme in enumerate(THEME_BASES, start=1)}
        ).alias("theme_order"),
        recode("theme", THEME_BASES).alias("base"),
        "base_weight",
        "multiple_response",
        "answers",
        "geo_level",
    )


def build_population_profile(carers: DataFrame) -> DataFrame:
    """Estimate the carer population, median age and number willing to care for pay, overall and by sex."""
    age_distribution = materialize(
        carers.groupBy("sex", "age")
        .agg(
            F.expr("count(*) AS respondents"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(IF(p6_47 = '1', weight, 0)) AS willing"),
        )
        .withColumn("sex", F.expr("explode(array_compact(array('all', sex)))"))
    )
    total_weight = (
        age_distribution.where("sex = 'all'").select(F.sum("weight")).scalar()
    )
    totals = age_distribution.groupBy("sex").agg(
        *sums("respondents", "weight", "willing")
    )
    return totals.join(
        weighted_median(age_distribution, ["sex"], "age", "median_age"), "sex", "left"
    ).select(
        "sex",
        "respondents",
        F.expr("weight / 1e6 AS millions"),
        (F.expr("100D * weight") / total_weight).alias("pct_of_carers"),
        "median_age",
        F.expr("willing / 1e6 AS would_care_paid_millions"),
    )


def compute_activity_by_sex(carers: DataFrame) -> DataFrame:
    """Compute the weighted percentage of carers in each main activity, separately for women and men."""
    sexes = ("women", "men")
    activity_weights = materialize(
        carers.where("sex IS NOT NULL AND p5_6 IS NOT NULL")
        .groupBy(F.expr("p5_6 AS activity_code"))
        .agg(*(F.expr(f"sum(IF(sex = '{sex}', weight, 0)) AS {sex}") for sex in sexes))
    )
    totals = activity_weights.selectExpr(
        "struct(sum(women) AS women, sum(men) AS men)"
    ).scalar()
    return activity_weights.withColumn("totals", totals).select(
        "activity_code",
        recode("activity_code", MAIN_ACTIVITIES).alias("activity"),
        *(
            F.expr(f"coalesce(try_divide(100D * {sex}, totals.{sex}), 0D) AS pct_{sex}")
            for sex in sexes
        ),
    )
