"""Parse survey microdata. Codes remain strings, and rows without a positive weight do not count towards estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import recode
from areastat.functions.text import trim_to_null, to_number
from areastat.sources.tables import HOURS_COLUMNS, REASON_COLUMNS

# Questionnaire answer codes.
SEXES = {"1": "men", "2": "women"}
ACTIVITY_STATUSES = {
    "1": "employed",
    "2": "unemployed",
    "3": "retired",
    "4": "student",
    "5": "home",
    "6": "other",
}

# Years of schooling completed before each level. Levels 00 and 01 (none, pre-school) count as zero years.
YEARS_BEFORE_LEVEL = {
    "02": 0,
    "03": 6,
    "04": 9,
    "05": 9,
    "06": 9,
    "07": 12,
    "08": 12,
    "09": 16,
    "10": 16,
    "11": 18,
}
MAX_SCHOOL_YEARS = 22

# Weekly hours columns, named as in the source file and the published tables.
ALL_WORK = "activ_prod_sin_cp"
PAID_WORK = "activ_merc"
HOUSEWORK = "trab_no_rem_hog"
ALL_CARE = "trab_no_rem_cuid_hog"
CARE_0_5 = "cuid_int_0a5_sin_cp"
CARE_6_14 = "cuid_int_6a14_sin_cp"
CARE_60_UP = "cuid_int_60mas_sin_cp"
SPECIAL_CARE = "cuid_esp_int_hog_sin_cp"


def parse_respondents(time_use: DataFrame) -> DataFrame:
    """Parse the time-use survey into typed columns without filtering on weight."""
    parsed = time_use.withColumns(
        {
            "sex": recode("trim(sexo)", SEXES),
            "status": recode("trim(cond_aee)", ACTIVITY_STATUSES),
            "age": to_number("edad"),
            "weight": to_number("fac_per"),
            "school_years": _derive_school_years(),
            **{name: to_number(name) for name in HOURS_COLUMNS},
        }
    )
    return parsed.selectExpr(
        "llaveper AS person_key",
        "llavehog AS household_key",
        "cve_ent AS state_key",
        "est_dis AS stratum",
        "upm_dis AS sampling_unit",
        "trim(tloc) <=> '1' AS in_large_city",
        "sex",
        "status",
        "age",
        "weight",
        # Cap here so the expression is generated once. Duplicating it makes the scan's code too large for the JVM to compile.
        f"IF(school_years > {MAX_SCHOOL_YEARS}, {MAX_SCHOOL_YEARS}, school_years) AS school_years",
        *HOURS_COLUMNS,
    )


def respondents(time_use: DataFrame) -> DataFrame:
    """Return parsed time-use survey rows with a positive weight."""
    return parse_respondents(time_use).where("weight > 0")


def _derive_school_years() -> Column:
    years = recode("trim(niv)", YEARS_BEFORE_LEVEL) + F.coalesce(
        to_number("gra"), F.lit(0.0)
    )
    is_below_primary = F.expr("trim(niv) IN ('00', '01')")
    return F.when(is_below_primary, 0.0).otherwise(years)


def carers(carer_survey: DataFrame) -> DataFrame:
    """Return parsed carer survey rows with a positive weight. The survey has no geographic columns."""
    answer_columns = ("p5_6", "p6_42", *REASON_COLUMNS, "p6_46", "p6_47", "p6_48")
    parsed = carer_survey.withColumns(
        {
            "sex": recode("trim(sexo)", SEXES),
            "age": to_number("edad"),
            "weight": to_number("fac_cui"),
            **{name: trim_to_null(name) for name in answer_columns},
        }
    )
    return parsed.selectExpr("sex", "age", "weight", *answer_columns).where(
        "weight > 0"
    )


def households(members: DataFrame) -> DataFrame:
    """Aggregate the roster to one row per household, with care needs, size, female-head flag and weight.

    State and weight can differ between members; each takes the first valid value in person key order.
    """
    parsed = members.withColumns(
        {
            "age": to_number("edad"),
            "weight": to_number("fac_hog"),
            "needs_help": F.expr("trim(p3_6_6) IN ('3', '4')"),
        }
    )
    return parsed.groupBy(F.expr("llavehog AS household_key")).agg(
        F.expr("min_by(cve_ent, llaveper) AS state_key"),
        F.expr("int(count(*)) AS household_size"),
        F.expr("int(count_if(age <= 5)) AS children_0_5"),
        F.expr("int(count_if(age >= 6 AND age <= 14)) AS children_6_14"),
        F.expr("int(count_if(age >= 60)) AS elders_60"),
        F.expr("int(count_if(needs_help)) AS disabled"),
        F.expr("int(count_if(age <= 5 OR needs_help)) AS in_need"),
        F.expr("count_if(trim(paren) = '1' AND trim(sexo) = '2') > 0 AS female_head"),
        F.expr("min_by(weight, IF(weight > 0, llaveper, NULL)) AS weight"),
    )
