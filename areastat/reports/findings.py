"""Headline findings on time use and carers, selected so that small-sample estimates never rank first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.rounding import round_off_noise
from areastat.functions.territory import NATIONAL
from areastat.operators.reshape import to_long
from areastat.surveys.microdata import ALL_CARE
from areastat.surveys.time_use import MIN_PRECISE_PARTICIPANTS

# SQL predicate that selects the carer survey response for each national finding.
CARER_FINDINGS = {
    "searched": "theme = 'search' AND category = '1'",
    "first_reason": "theme = 'reasons' AND list_order = 1",
    "second_reason": "theme = 'reasons' AND list_order = 2",
    "prefers_home": "theme = 'preference' AND category = '1'",
    "would_not_hire": "theme = 'preference' AND category = '5'",
    "would_care_paid": "theme = 'willingness' AND category = 'p6_47'",
    "would_train": "theme = 'willingness' AND category = 'p6_48'",
}


def _round_for_display(expr: str) -> str:
    """Return SQL that rounds to the one displayed decimal, so only visible differences produce findings."""
    return f"bround({round_off_noise(expr)}, 1)"


def state_findings(
    gap_df: DataFrame,
    workday_df: DataFrame,
    groups_df: DataFrame,
    activities_df: DataFrame,
) -> DataFrame:
    """Return each state's unpaid work gap, most unequal care activity, top carer groups and national comparison."""
    return (
        _widest_gaps(gap_df)
        .join(
            workday_df.where("sex = 'women'").select("state_key", "unpaid_gap"),
            "state_key",
            "left",
        )
        .join(_highest_care_groups(groups_df), "state_key", "left")
        .join(_compare_with_national(activities_df), "state_key", "left")
        .select(
            "state_key",
            "unpaid_gap",
            "widest_activity",
            "widest_ratio",
            "fragile_activities",
            "peak_age_group",
            "employed_care_more",
            "fewer_care_than_nation",
            "fewer_hours_than_nation",
        )
    )


def _widest_gaps(gap_df: DataFrame) -> DataFrame:
    eligible = "startswith(activity, 'cuid_') AND hours_ratio IS NOT NULL"
    precise = f"women_participants >= {MIN_PRECISE_PARTICIPANTS}"
    states_df = gap_df.groupBy("state_key").agg(
        F.expr(
            f"min(IF({eligible} AND {precise}, struct(-hours_ratio, activity, hours_ratio), NULL)) AS widest"
        ),
        F.expr(
            f"collect_list(IF({eligible} AND NOT {precise}, struct(activity, hours_ratio), NULL)) AS fragile"
        ),
    )
    return states_df.selectExpr(
        "state_key",
        "widest.activity AS widest_activity",
        "widest.hours_ratio AS widest_ratio",
        "array_sort(filter(fragile, rival -> rival.hours_ratio >= widest.hours_ratio).activity) AS fragile_activities",
    )


def _highest_care_groups(groups_df: DataFrame) -> DataFrame:
    employed_pct, at_home_pct = (
        f"max(IF(breakdown = 'status' AND group_label = '{status}', {_round_for_display('pct_caring')}, NULL))"
        for status in ("employed", "home")
    )
    age_sort_key = f"IF(breakdown = 'age' AND hours IS NOT NULL, struct(-{_round_for_display('hours')}, group_label), NULL)"
    return (
        groups_df.where("reliable")
        .groupBy("state_key")
        .agg(
            F.expr(f"min({age_sort_key}).group_label AS peak_age_group"),
            F.expr(f"{employed_pct} > {at_home_pct} AS employed_care_more"),
        )
    )


def _compare_with_national(activities_df: DataFrame) -> DataFrame:
    def is_below_national(column: str) -> str:
        national = f"max(IF(scope = '{NATIONAL}', {_round_for_display(column)}, NULL)) OVER (PARTITION BY activity)"
        return f"{_round_for_display(column)} < {national}"

    return activities_df.where(f"sex = 'women' AND activity = '{ALL_CARE}'").selectExpr(
        "scope AS state_key",
        f"{is_below_national('pct_doing')} AS fewer_care_than_nation",
        f"{is_below_national('hours')} AS fewer_hours_than_nation",
    )


def national_findings(activities_df: DataFrame, themes_df: DataFrame) -> DataFrame:
    """Return the national findings from both surveys, each with its subject, unrounded value and source."""
    by_activity_df = (
        activities_df.where(f"scope = '{NATIONAL}'")
        .groupBy("activity")
        .agg(
            F.expr("max(IF(sex = 'women', pct_doing, NULL)) AS pct"),
            F.expr("max(IF(sex = 'women', hours, NULL)) AS women"),
            F.expr("max(IF(sex = 'men', hours, NULL)) AS men"),
        )
    )
    summary_df = by_activity_df.agg(
        F.expr(
            f"max(IF(activity = '{ALL_CARE}', struct(activity, pct, women, men), NULL)) AS care"
        ),
        F.expr(
            f"""min(IF(activity != '{ALL_CARE}' AND women IS NOT NULL,
                       struct(-{round_off_noise('women')}, activity, women, men), NULL)) AS heaviest"""
        ),
    )
    subject_and_value = {
        "women_caring": ("care.activity", "care.pct"),
        "women_hours": ("care.activity", "care.women"),
        "men_hours": ("care.activity", "care.men"),
        "most_intensive": ("heaviest.activity", "heaviest.women"),
        "most_intensive_ratio": (
            "heaviest.activity",
            "try_divide(heaviest.women, heaviest.men)",
        ),
    }
    time_use_df = to_long(
        summary_df,
        ["'time_use' AS source"],
        ("finding", "subject", "value"),
        subject_and_value,
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in CARER_FINDINGS.items()
    )
    carers_df = themes_df.selectExpr(
        "'carer_survey' AS source",
        f"CASE {when_clauses} END AS finding",
        "category AS subject",
        "pct AS value",
    )
    return (
        time_use_df.unionByName(carers_df)
        .where("finding IS NOT NULL AND value IS NOT NULL")
        .selectExpr(
            "finding", "subject", "value", f"'{NATIONAL}' AS geo_level", "source"
        )
    )
