from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from areastat.functions import expressions, periods, rounding, territory, text, weighted
from areastat.operators.reshape import create_small_dataframe
from tests.support.odd_tables import INVALID_NUMBERS
from tests.support.results import settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``v`` maps each input to its expected output."""

    def assert_column_values(column, expected, data_type="string"):
        input_df = create_small_dataframe(
            spark, [(value,) for value in expected], f"v {data_type}"
        )
        assert [row[0] for row in input_df.select(column).collect()] == list(
            expected.values()
        )

    return assert_column_values


def test_trim_to_null_trims_spaces_only(check):
    check(
        text.trim_to_null("v"),
        {" a b ": "a b", "": None, "  ": None, None: None, "\ta": "\ta"},
    )


def test_to_number_parses_only_finite_decimals(check):
    valid_cases = {
        "07": 7.0,
        " -99.25  ": -99.25,
        "+.5": 0.5,
        "5.": 5.0,
        "1.0E-4": 0.0001,
    }
    valid_cases |= {
        "1.5e+003": 1500.0,
        "1e100": 1e100,
        "1.0E-100": 1e-100,
        "0" * 400 + "1": 1.0,
    }
    check(
        text.to_number("v"),
        valid_cases
        | dict.fromkeys((*INVALID_NUMBERS, "1e999", "9" * 400, "1.2.3", "5\n")),
    )


def test_to_count_truncates_and_returns_null_on_overflow(check):
    max_bigint = 2**63 - 1
    valid_cases = {
        "1026.0": 1026,
        "1026.9": 1026,
        "-3.9": -3,
        " 07 ": 7,
        "1e3": 1000,
        str(max_bigint): max_bigint,
    }
    check(
        text.to_count("v"),
        valid_cases
        | dict.fromkeys((*INVALID_NUMBERS, str(max_bigint + 1), "1e30", "1e999999999")),
    )
    check(text.to_count("v", "int"), {"2147483647.5": 2147483647, "2147483648": None})


def test_to_rate_rounds_half_up_and_returns_null_on_overflow(check):
    check(
        text.to_rate("v"),
        {
            "16.25": Decimal("16.3"),
            "-0.05": Decimal("-0.1"),
            "13401.0": None,
            "": None,
            "*": None,
        },
    )
    check(text.to_rate("v", 4, 2), {"2.675": Decimal("2.68"), "99.995": None})
    check(text.to_rate("v", 10, 1), {"13401.0": Decimal("13401.0")})


def test_to_flag_parses_booleans(check):
    check(
        text.to_flag("v"),
        {"True": True, " false ": False, "y": True, "0": False, "sí": None, "": None},
    )


def test_to_month_requires_yyyy_mm_format(check):
    invalid_cases = dict.fromkeys(
        (
            "2019-13",
            "2019-00",
            "2019-1",
            "2019",
            "2019 05",
            "2019-05-01",
            "0000-01",
            "2019-05\n",
            None,
        )
    )
    check(text.to_month("v"), {" 2019-05 ": date(2019, 5, 1), **invalid_cases})


def test_strip_accents_handles_composed_and_decomposed_unicode(check):
    check(
        text.strip_accents("v"),
        {
            "Álvaro Ñu": "Alvaro Nu",
            "A\u0301gu\u0308e": "Ague",
            "Việt": "Viet",
            "ßø": "ßø",
        },
    )


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Nombre (Razón Social)", "nombre_razon_social"),
        ("0 a 2 años", "c_0_a_2_anos"),
        ("% hogares / jefa", "pct_hogares_jefa"),
        ("\ufeffENTIDAD", "entidad"),
        ("__P_60YMAS__F", "p_60ymas_f"),
    ],
)
def test_column_name_normalises_headers(header, name):
    assert text.column_name(header) == name


def test_half_up_and_half_even_rounding_differ_on_ties(check):
    check(
        rounding.round_half_up("v"),
        {16.25: Decimal("16.3"), 0.15: Decimal("0.2"), 1e6: None},
        "double",
    )
    check(
        rounding.round_half_even("v"),
        {16.25: Decimal("16.2"), 0.15: Decimal("0.2"), 0.45: Decimal("0.4")},
        "double",
    )
    check(
        rounding.round_half_even("v", places=0),
        {2.5: Decimal("2.0"), 3.5: Decimal("4.0")},
        "double",
    )


def test_floating_point_error_does_not_affect_rounding_ties(check):
    check(
        rounding.round_half_even(rounding.round_off_noise("v")),
        {3.2500000000000004: Decimal("3.2")},
        "double",
    )


def test_bucketize_upper_bounds_are_inclusive(check):
    expected = {
        11.0: None,
        11.5: "young",
        17.0: "young",
        17.5: "adult",
        29.0: "adult",
        30.0: None,
        None: None,
    }
    check(
        expressions.bucketize("v", (11, 17, 29), ("young", "adult")), expected, "double"
    )


def test_recode_compares_codes_as_strings(check):
    check(
        expressions.recode("v", {"1": "it's", "\\": "slash"}),
        {"1": "it's", "01": None, "\\": "slash", None: None},
    )


def test_quoted_escapes_special_characters_in_column_names(spark):
    df = spark.range(1).toDF("a `b`.c")
    assert df.selectExpr(expressions.quoted("a `b`.c")).first()[0] == 0


def test_geo_key_validation_and_level_inference(check):
    expected_validity = {
        "090010001003A": True,
        "090010001003a": False,
        "90010001003A": False,
        "090010001003A\n": False,
        None: False,
    }
    check(territory.is_well_formed("v", "tract"), expected_validity)
    expected_levels = {
        "national": "national",
        "09": "state",
        "09001": "municipality",
        "090010001003A": "tract",
        "090": None,
    }
    check(territory.infer_geo_level("v"), expected_levels)


def test_semester_arithmetic(check):
    check(
        periods.semester_number("v") - 4052,
        {"2026-01": 0, "2026-06": 0, "2026-07": 1, "2027-01": 2},
    )
    check(periods.add_semesters("v", "3"), {"2026-S1": "2027-S2", "2026-S2": "2028-S1"})


def test_utc_week_start_ignores_session_time_zone(spark, check):
    expected = {
        datetime(2026, 1, 5, 0, 0, tzinfo=UTC): date(2026, 1, 5),
        datetime(2026, 1, 4, 23, 59, 59, 999999, tzinfo=UTC): date(2025, 12, 29),
        datetime(1969, 12, 28, 12, 0, tzinfo=UTC): date(1969, 12, 22),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Mexico_City"}):
        check(periods.utc_week_start("v"), expected, "timestamp")


def test_nulls_are_excluded_from_mean_but_included_in_percent_denominator(spark):
    df = create_small_dataframe(
        spark, [(10.0, 1.0), (0.0, 3.0), (None, 4.0)], "hours double, weight double"
    )
    aggregated_df = df.agg(
        weighted.weighted_mean("hours"),
        weighted.weighted_mean("hours", where="hours > 0"),
        weighted.weighted_mean("hours", where="hours > 10"),
        weighted.weighted_percent("hours > 0"),
        F.count("*"),
    )
    assert tuple(aggregated_df.first()) == (2.5, 10.0, None, 12.5, 3)
