"""Tests for the business rules behind the reported indicators, using small hand-calculated cases."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from areastat.access import summaries
from areastat.operators.reshape import create_small_dataframe
from areastat.plans.study import Study
from areastat.reports import findings
from areastat.reports.headlines import OriginMetadata, parse_labelled_figures
from areastat.supply import history
from areastat.surveys import time_use
from areastat.surveys.microdata import (
    ALL_CARE,
    ALL_WORK,
    CARE_0_5,
    CARE_60_UP,
    HOUSEWORK,
    SPECIAL_CARE,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import collect_by_key, source

MUNICIPALITY_ROW = dict(loc="0000", ageb="0000", nom_loc="Total del municipio")


@pytest.fixture
def study(spark):
    return lambda **tables: Study(
        spark, lambda name: source(spark, name, *tables.get(name, ()))
    )


def test_suppressed_values_are_null_not_zero(study):
    counts = dict(p_0a2="*", p_3a5="10", p_60ymas="0", pobtot="0")
    dataset = study(
        census=[MUNICIPALITY_ROW | counts], establishments=[dict(codigo_act="624412")]
    )
    row = dataset.municipality_supply_demand.first()
    assert (row.children_0_5, row.childcare, row.children_per_childcare) == (
        None,
        1,
        None,
    )
    assert row.pct_public_childcare == 100
    assert (
        row.elders_60,
        row.elder_care,
        row.elders_per_facility,
        row.pct_60_plus,
    ) == (0, 0, None, None)


def test_out_of_state_support_counts_and_zero_denominator_yields_null(study):
    """Use three single-tract municipalities one degree apart. The second has childcare nearby in another state."""
    census = []
    establishments = [
        dict(cve_ent="15", codigo_act="624411", latitud="2.008", longitud="0")
    ]
    for mun, children in enumerate((50, 50, 10), start=1):
        counts = dict(
            p_15ymas_f="100",
            p_60ymas_f="0",
            p_0a2=str(children),
            p_3a5="0",
            pcdisc_mot2="0",
        )
        census += [
            dict(mun=f"00{mun}", ageb="0010", **counts),
            MUNICIPALITY_ROW | dict(mun=f"00{mun}"),
        ]
        establishments.append(dict(cve_mun=str(mun), latitud=str(mun), longitud="0"))
    dataset = study(census=census, establishments=establishments)
    pct_unsupported = dict(
        dataset.municipality_summary.select(
            "municipality_key", "pct_unsupported"
        ).collect()
    )
    assert pct_unsupported == {
        "09001": Decimal("100.0"),
        "09002": Decimal("0.0"),
        "09003": None,
    }
    funnel_df = (
        summaries.funnel(dataset.tract_support_access)
        .where("area_key = '09'")
        .orderBy("stage_order")
    )
    assert funnel_df.select("tracts", "women").collect() == [
        (3, 300),
        (2, 200),
        (1, 100),
        (1, 100),
    ]


def test_tract_centre_is_robust_to_outliers_and_duplicates(study):
    points = [dict(latitud=str(lat), longitud="-99") for lat in (0, 19.1, 19.3, 80)]
    establishments = [
        *points,
        *[points[0] | dict(id="1")] * 9,
        dict(latitud="-99", longitud="19.2"),
    ]
    assert study(establishments=establishments).centres.collect() == [
        ("0900100010010", 4, pytest.approx(19.2), -99)
    ]


def test_unpaid_gap_uses_unrounded_means(study):
    hours_by_sex = {"2": "31.351241073080622", "1": "18.63555761736916"}
    employed = [
        {"sexo": sex, "cond_aee": "1", HOUSEWORK: hours, ALL_CARE: "0"}
        for sex, hours in hours_by_sex.items()
    ]
    assert {
        round(row.unpaid_gap, 1)
        for row in study(time_use=employed).double_workday.collect()
    } == {12.7}


def test_hours_ratio_uses_rounded_hours(study):
    respondents = [
        {"sexo": "2", ALL_CARE: "2.25"},
        {"sexo": "1", ALL_CARE: "1.55"},
        {"sexo": "1", ALL_CARE: "NA"},
    ]
    row = collect_by_key(study(time_use=respondents).time_use_gender_gap, "activity")[
        ALL_CARE
    ]
    assert (row.hours_ratio, row.burden_ratio) == (
        Decimal("1.38"),
        pytest.approx(2.25 / (1.55 / 2)),
    )


def test_widest_gap_finding_excludes_small_samples(study):
    women = [
        {
            CARE_0_5: "2",
            CARE_60_UP: "9" if n < 99 else "0",
            SPECIAL_CARE: "1" if n < 5 else "0",
        }
        for n in range(100)
    ]
    dataset = study(
        time_use=[
            *women,
            {"sexo": "1", CARE_0_5: "1", CARE_60_UP: "1", SPECIAL_CARE: "1"},
        ]
    )
    row = findings.state_findings(
        dataset.time_use_gender_gap,
        dataset.double_workday,
        dataset.women_care_by_group,
        dataset.time_use_activity_table,
    ).first()
    assert (row.widest_activity, row.widest_ratio, row.fragile_activities) == (
        CARE_0_5,
        2,
        [CARE_60_UP],
    )


def test_benchmark_compares_at_one_decimal_place(study):
    respondents_df = study(
        time_use=[{ALL_WORK: "61.14"}, {ALL_WORK: "0"}, {"sexo": "9", ALL_WORK: "58.1"}]
    ).respondents
    actual = dict(
        time_use.benchmark_total_work(respondents_df)
        .select("sex", "reproduced")
        .collect()
    )
    assert actual == {"all": True, "women": True, "men": False}


def test_standard_error_matches_simple_random_sampling_with_one_respondent_per_psu(
    study,
):
    respondents_df = study(
        time_use=[{"upm_dis": str(hours), ALL_CARE: str(hours)} for hours in (2, 4, 9)]
    ).respondents
    row = time_use.estimate_care_hours_errors(respondents_df).first()
    assert (row.hours, row.standard_error) == pytest.approx((5, (13 / 3) ** 0.5))


@pytest.mark.parametrize(
    "indicator", [time_use.activity_table, time_use.gender_gap, time_use.women_by_group]
)
def test_indicators_are_invariant_to_weight_scaling(spark, dirty_dir, indicator):
    respondents_df = Study.open(spark, dirty_dir).respondents
    scaled_df = respondents_df.withColumn("weight", F.expr("weight / 7"))
    assert_same_rows(
        indicator(scaled_df).toArrow(), indicator(respondents_df).toArrow()
    )


def test_editions_resample_to_semesters_and_listing_gap_counts_as_exit(study):
    listings = [
        dict(id="1", edicion=edition, codigo_act="624411")
        for edition in ("2020-01", "2021-07")
    ]
    dataset = study(establishments=[*listings, dict(edicion="2020-06")])
    series_df = history.resample_to_semesters(dataset.supply_history).where(
        "area_key = '09' AND series = 'total'"
    )
    assert [
        (row.edition, row.facilities, row.filled)
        for row in series_df.orderBy("period").collect()
    ] == [
        ("2020-06", 0, False),
        ("2020-06", 0, True),
        ("2020-06", 0, True),
        ("2021-07", 1, False),
    ]
    turnover_df = history.compute_turnover(dataset.listings, dataset.editions).where(
        "facility_type = 'childcare'"
    )
    assert [row[-4:] for row in turnover_df.orderBy("edition").collect()] == [
        (0, 0, 1, 0),
        (0, 1, 0, 1),
    ]


def test_parse_labelled_figures_splits_keys_casts_values_and_adds_metadata(spark):
    rows = [
        ("Census · women in those tracts", "1250"),
        ("Census · tracts", "8.25"),
        ("Census", " Villa "),
    ]
    df = create_small_dataframe(spark, rows, "key string, value string")
    units = [("women", "women"), ("tracts", "tracts")]
    assert parse_labelled_figures(
        df, {"Census": OriginMetadata("state", "census")}, units
    ).drop("key").collect() == [
        ("women in those tracts", Decimal("1250.0"), None, "women", "state", "census"),
        ("tracts", Decimal("8.3"), None, "tracts", "state", "census"),
        (None, None, "Villa", "text", "state", "census"),
    ]
    with pytest.raises(PySparkException, match="No source is known for Census"):
        parse_labelled_figures(
            df, {"Directory": OriginMetadata("state", "establishments")}, units
        ).collect()


def test_sparse_histogram_stays_small_with_extreme_outlier(spark):
    rows = [("09", "09001", 12.0, False), ("09", "09002", 4e9, True)]
    tracts_df = create_small_dataframe(
        spark,
        rows,
        "state_key string, municipality_key string, care_load double, high_load boolean",
    )
    histograms = collect_by_key(summaries.build_sparse_histogram(tracts_df), "area_key")
    assert {area: len(row.histogram) for area, row in histograms.items()} == {
        "09": 2,
        "09001": 1,
        "09002": 1,
    }
    assert (histograms["09001"].first_bin, histograms["09001"].last_bin) == (
        12,
        4_000_000_000,
    )
