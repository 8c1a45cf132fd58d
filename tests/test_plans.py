"""Test predicate pushdown, column pruning, skew join handling and recovery from lost shuffle files."""

import re
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from areastat.marketplace import audit, links, listings, matching
from areastat.plans.market import Market
from areastat.plans.registry import get_all_queries
from areastat.plans.study import Study
from areastat.sources.tables import read_source
from tests.support.results import get_physical_plan, settings
from tests.support.tables import source, write_tables

# Scale down thresholds so test tables behave like cluster-sized data: broadcasts are off and kilobytes count as large.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def scans(spark):
    """Yield a function that returns the untruncated FileScan lines of a DataFrame's physical plan."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda df: [
            line for line in get_physical_plan(df).splitlines() if "FileScan" in line
        ]


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):\w+", scan.split("ReadSchema: ")[1]))


def test_scans_push_down_edition_filter_and_prune_columns(spark, tiny_dir, scans):
    establishments_scan, census_scan = sorted(
        scans(Study.open(spark, tiny_dir).municipality_supply_demand),
        key=lambda scan: "pobtot" in scan,
    )
    assert (
        "EqualTo(edicion," in establishments_scan
        and "EqualTo(nom_loc,Total del municipio)" in census_scan
    )
    assert get_scanned_columns(establishments_scan) == {
        "id",
        "edicion",
        "codigo_act",
        "cve_ent",
        "cve_mun",
    }
    assert not {"psinder", "tothog", "mza"} & get_scanned_columns(census_scan)


def test_survey_tables_use_single_pruned_scan(spark, tiny_dir, scans):
    study = Study.open(spark, tiny_dir)
    (scan,) = scans(study.women_care_by_group)
    assert get_scanned_columns(scan) == {
        "cve_ent",
        "sexo",
        "edad",
        "cond_aee",
        "fac_per",
        "trab_no_rem_cuid_hog",
    }
    tables = (
        study.time_use_activity_table,
        study.time_use_gender_gap,
        study.double_workday,
        study.carer_survey_themes,
    )
    assert [len(scans(table)) for table in tables] == [1, 1, 1, 1]


@contextmanager
def checkpointed_plans():
    """Capture the executed physical plan of every DataFrame checkpointed within the context."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    with patch.object(ClassicDataFrame, "checkpoint", checkpoint_and_record):
        yield plans


def test_centroids_and_facilities_share_one_establishments_scan(spark, tiny_dir, scans):
    with checkpointed_plans() as plans:
        assert not scans(Study.open(spark, tiny_dir).tract_support_access)
    (plan,) = (plan for plan in plans if "establishments.parquet" in plan)
    assert plan.count("FileScan") == 1


def test_women_features_codegen_stays_within_jit_limit(spark, tmp_path, capsys):
    """The JVM does not JIT-compile methods larger than 8,000 bytes, so they run interpreted."""
    woman = dict(niv="09", gra="9", trab_no_rem_cuid_hog="3")
    study = Study.open(
        spark, write_tables(tmp_path, time_use=[woman], household_members=[{}])
    )
    with patch.object(
        ClassicDataFrame,
        "checkpoint",
        autospec=True,
        side_effect=ClassicDataFrame.checkpoint,
    ) as spy:
        assert study.women.select("school_years").collect() == [(22,)]
    for call in spy.call_args_list:
        call.args[0].explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_request_with_many_decisions_does_not_raise_window_limit_for_others(spark):
    tables = {
        "app_users": [{}],
        "care_services": [{}] * 5020,
        "care_requests": [{}, {}],
        "match_decisions": [
            dict(servicio_id=service_id) for service_id in range(1, 5001)
        ],
    }
    market = Market(spark, lambda name: source(spark, name, *tables[name]))
    with checkpointed_plans() as plans:
        top_services = matching.get_top_services(
            market.requests, market.zoned_services, market.decisions
        )
    assert sorted(
        top_services.select("request_id", "service_id", "list_order").collect()
    ) == [
        (request_id, offset + rank, rank)
        for request_id, offset in ((1, 5000), (2, 0))
        for rank in range(1, 11)
    ]
    assert any(
        re.search(r"WindowGroupLimit .*block#.*row_number\(\), 10, Partial", plan)
        for plan in plans
    )


def make_skewed_reader(spark, input_dir, table, column):
    """Return a source reader that skews `table` by giving about half its rows the first non-null value of `column`."""

    def read(name):
        df = read_source(spark, input_dir, name)
        if name != table:
            return df
        hot_key = df.dropna(subset=column).first()[column]
        skewed_column = F.when(
            F.xxhash64(df.columns[0]) % 2 == 0, F.lit(hot_key)
        ).otherwise(F.col(column))
        return df.withColumn(column, skewed_column).repartition(8).checkpoint()

    return read


def run_audit(market):
    return audit.find_rule_violations(
        market.decisions,
        market.requests,
        market.services,
        market.hours,
        market.follow_ups,
    )


SKEWED_JOINS = {
    "household": ("time_use", "llavehog", lambda study, market: study.women),
    "owner": (
        "care_services",
        "cuidadora_id",
        lambda study, market: market.zoned_services,
    ),
    "other party": (
        "care_services",
        "cuidadora_id",
        lambda study, market: links.build_inboxes(market.links, market.users),
    ),
    "request": ("match_decisions", "solicitud_id", lambda study, market: market.ledger),
    "service": (
        "match_decisions",
        "servicio_id",
        lambda study, market: matching.explain_matches(
            market.decisions, market.requests, market.zoned_services
        ),
    ),
    "link": ("work_hours", "vinculacion_id", lambda study, market: run_audit(market)),
    "zone": (
        "care_requests",
        "ageb",
        lambda study, market: listings.look_up_request_zones(
            market.requests,
            study.tracts,
            study.tract_loads.withColumn("unsupported", F.lit(False)),
        ),
    ),
}


@pytest.mark.parametrize(
    ("table", "column", "build"), SKEWED_JOINS.values(), ids=SKEWED_JOINS
)
def test_aqe_splits_skewed_join_partitions(spark, large_dir, table, column, build):
    read = make_skewed_reader(spark, large_dir, table, column)
    with settings(spark, CLUSTER_LIKE_CONF), checkpointed_plans() as plans:
        build(Study(spark, read), Market(spark, read)).checkpoint()
    assert any("skew=true" in plan for plan in plans)


@pytest.mark.parametrize(
    "name", ["unsupported_tract_ranking", "link_inboxes", "match_top_services"]
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, name):
    result = get_all_queries()[name](spark, sample_dir)
    expected = sorted(result.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert sorted(result.collect()) == expected
