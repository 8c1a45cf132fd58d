from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from areastat.marketplace.matching import ServiceFinder
from areastat.operators import joins
from areastat.plans.market import Market
from areastat.sources.tables import read_source_stream
from areastat.sources.versioned import VersionedTable
from areastat.streaming import facilities, marketplace
from areastat.streaming.copies import deduplicate_within_batches
from tests.support.results import settings
from tests.support.tables import (
    NEW_YEAR,
    make_arrow_table,
    collect_by_key,
    source,
    write_tables,
)

TRACT = "0900700010011"


class FileStreamSource:
    """A streaming source for one input table that reads each file in a landing directory as a micro-batch."""

    def __init__(self, spark, base_dir: Path, table_name: str):
        self._landing = base_dir / "landing"
        self._name = table_name
        self._numbers = count()
        self._landing.mkdir(parents=True)
        self.table = str(base_dir / "table")
        self.rows = read_source_stream(
            spark, str(self._landing), table_name, files_per_batch=1
        )

    def deliver(self, *rows):
        staging_path = self._landing / ".arriving"
        pq.write_table(make_arrow_table(self._name, rows), staging_path)
        staging_path.rename(self._landing / f"{next(self._numbers)}.parquet")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_late_arriving_older_edition_does_not_overwrite_register(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path, "establishments")
    latest_row = dict(
        id="7", edicion="2026-04", codigo_act=" 624412", nom_estab=" ", cve_mun="2"
    )
    stream.deliver(latest_row, dict(id="8", codigo_act="461110"))
    facilities.start_register_stream(stream.rows, stream.table).awaitTermination()
    stream.deliver(
        dict(id="7", edicion="2016-02", codigo_act="623311", nom_estab="Old name"),
        latest_row,
    )
    facilities.start_register_stream(stream.rows, stream.table).awaitTermination()
    register_rows = facilities.get_register_table(spark, stream.table).read().collect()
    assert register_rows == [
        ("7", "2016-02", "2026-04", 2, None, "childcare", "public", "09002")
    ]


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
def test_hours_are_counted_exactly_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, stored_before_the_stop
):
    stream = FileStreamSource(spark, tmp_path, "work_hours")
    stream.deliver(dict(id=1), dict(id=1), dict(id=2, confirmada_contratante=True))
    original_commit = VersionedTable.commit

    def fail_commit(table, changes, version):
        if stored_before_the_stop:
            original_commit(table, changes, version)
        raise RuntimeError("The machine went away.")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", fail_commit)
        marketplace.start_link_hours_stream(
            stream.rows, stream.table
        ).awaitTermination()
    stream.deliver(
        dict(id=1),
        dict(id=3, horas=5, creado_en=NEW_YEAR - timedelta(days=400)),
        dict(id=4, fecha=date(2999, 3, 9)),
    )
    marketplace.start_link_hours_stream(stream.rows, stream.table).awaitTermination()
    totals_df = (
        marketplace.get_link_hours_table(spark, stream.table)
        .read()
        .drop("last_logged_at")
    )
    assert sorted(totals_df.collect()) == [
        (1, date(2026, 1, 1), 3, 9, 7),
        (1, date(2999, 3, 1), 1, 2, 2),
    ]


def test_suggestions_only_include_services_existing_at_request_time(spark, tmp_path):
    days = [NEW_YEAR + timedelta(days=offset) for offset in range(4)]
    tables = {
        "app_users": [dict(ageb=TRACT)],
        "care_services": [
            dict(cuidadora_id=9, creado_en=days[1]),
            dict(creado_en=days[2]),
            dict(tarifa_min=95, creado_en=days[3]),
        ],
    }
    finder = ServiceFinder(
        Market(spark, lambda name: source(spark, name, *tables[name])).zoned_services
    )
    stream = FileStreamSource(spark, tmp_path, "care_requests")
    for batch_days in ((3, 0), (2, 1)):
        stream.deliver(
            *(
                dict(id=day, ageb=TRACT, creado_en=days[day], estado="cerrada")
                for day in batch_days
            )
        )
        marketplace.start_suggestions_stream(
            stream.rows, finder, stream.table
        ).awaitTermination()
    suggestions_df = (
        marketplace.get_suggestions_table(spark, stream.table)
        .read()
        .orderBy("request_id")
    )
    assert suggestions_df.collect() == [
        (0, None, None),
        (1, 1, 70),
        (2, 2, 100),
        (3, 3, 100),
    ]


def test_batch_deduplication_reduces_duplicates_before_shuffle(spark):
    skewed_df = spark.range(30_000, numPartitions=1).selectExpr(
        "IF(id % 1000 = 0, id, -1) AS id", "string(NULL) AS note"
    )
    deduplicated_rows = deduplicate_within_batches(skewed_df).collect()
    assert (
        set(deduplicated_rows) == set(skewed_df.distinct().collect())
        and len(deduplicated_rows) < 40
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_weekly_reports_ignore_self_ratings_and_unaccepted_links(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    tables = {"care_services": [{}], "match_decisions": [{}, dict(estado="pendiente")]}
    market = Market(spark, lambda name: source(spark, name, *tables[name]))
    stream = FileStreamSource(spark, tmp_path, "follow_ups")
    stream.deliver(
        dict(id=1, tipo="problema"),
        dict(id=2, tipo="evaluacion", puntuacion=2),
        dict(id=3, vinculacion_id=2),
    )
    stream.deliver(
        dict(id=1, tipo="problema"),
        dict(id=4, tipo="evaluacion", puntuacion=5),
        dict(id=5),
    )
    stream.deliver(
        dict(
            id=6,
            tipo="evaluacion",
            puntuacion=5,
            usuario_id=1,
            creado_en=NEW_YEAR + timedelta(days=4),
        )
    )
    query = marketplace.start_problem_reports_stream(
        stream.rows, lambda: market, stream.table, every="0 seconds"
    )
    query.processAllAvailable()
    query.stop()
    reports_by_week = collect_by_key(
        marketplace.read_weekly_reports(spark, stream.table), "week_start"
    )
    assert {week: row[2:] for week, row in reports_by_week.items()} == {
        date(2025, 12, 29): (2, 1, 2, 3.5),
        date(2026, 1, 5): (0, 0, 0, None),
    }


def test_running_streams_pick_up_links_and_services_written_after_start(
    spark, tmp_path
):
    market_dir = write_tables(
        tmp_path / "market",
        care_services=[{}],
        match_decisions=[dict(estado="pendiente")],
    )
    follow_ups = FileStreamSource(spark, tmp_path / "notes", "follow_ups")
    requests = FileStreamSource(spark, tmp_path / "needs", "care_requests")
    finder = marketplace.RefreshingServiceFinder(lambda: Market.open(spark, market_dir))
    queries = [
        marketplace.start_problem_reports_stream(
            follow_ups.rows,
            lambda: Market.open(spark, market_dir),
            follow_ups.table,
            "0 seconds",
        ),
        marketplace.start_suggestions_stream(
            requests.rows, finder, requests.table, "0 seconds"
        ),
    ]
    for record_id in (1, 2):
        follow_ups.deliver(dict(id=record_id, tipo="problema"))
        requests.deliver(dict(id=record_id))
        for query in queries:
            query.processAllAvailable()
        write_tables(
            Path(market_dir),
            care_services=[{}, dict(tarifa_min=95)],
            match_decisions=[{}],
        )
    for query in queries:
        query.stop()
    assert marketplace.read_weekly_reports(spark, follow_ups.table).select(
        "carer_id", "problems"
    ).collect() == [(1, 1)]
    assert sorted(
        marketplace.get_suggestions_table(spark, requests.table)
        .read()
        .drop("score")
        .collect()
    ) == [(1, 1), (2, 2)]


def test_request_joins_one_candidate_per_service_group_despite_frequent_rank_changes(
    spark,
):
    """Each service is cheaper than all earlier ones and has one request with the same timestamp."""
    ids_df = spark.range(20_000)
    services_df = ids_df.selectExpr(
        "id AS service_id",
        "'comidas' AS offered_type",
        "int(30000 - id) AS tariff_min",
        "30000 AS tariff_max",
        "string(NULL) AS service_zone",
        "timestamp_seconds(id) AS offered_at",
    )
    requests_df = ids_df.selectExpr(
        "id AS request_id",
        "'comidas' AS wanted_type",
        "0 AS budget_min",
        "40000 AS budget_max",
        "string(NULL) AS request_zone",
        "timestamp_seconds(id) AS requested_at",
    )
    finder = ServiceFinder(services_df)
    assert finder.leaders_for(requests_df).count() == 20_000
    assert (
        finder.best_for(requests_df)
        .where("service_id = request_id AND score = 70")
        .count()
        == 20_000
    )
