from datetime import date

import pytest

from areastat.marketplace import confirmation, exports, links, matching, rules
from areastat.operators import joins
from areastat.operators.reshape import create_small_dataframe
from areastat.plans.market import Market
from areastat.plans.statements import load_statements
from tests.support.compare import assert_same_rows, run_statement
from tests.support.tables import collect_by_key, source, write_tables

TRACT = "0900700010011"
NEXT_TRACT = "090070001002A"
FAR_TRACT = "0901500010011"


@pytest.fixture
def market(spark):
    """Return a factory that builds a Market from the given rows, defaulting to one request, service and link."""

    def build(**tables):
        tables = {
            "care_requests": [{}],
            "care_services": [{}],
            "match_decisions": [{}],
        } | tables
        return Market(spark, lambda name: source(spark, name, *tables.get(name, ())))

    return build


def test_matching_scores_by_zone_and_price_and_excludes_decided_services(market):
    services = [
        {},
        dict(cuidadora_id=2),
        dict(cuidadora_id=3),
        dict(tarifa_min=131, tarifa_max=160),
    ]
    services += [
        dict(tipo_cuidado="traslados"),
        dict(tarifa_min=130, tarifa_max=160),
        dict(cuidadora_id=99),
        {},
    ]
    data = market(
        app_users=[dict(ageb=zone) for zone in (TRACT, NEXT_TRACT, FAR_TRACT)],
        care_services=services,
        care_requests=[dict(ageb=TRACT), dict(ageb=TRACT, estado="cerrada")],
        match_decisions=[dict(servicio_id=8, estado=None)] * 2,
    )
    top_services = matching.get_top_services(
        data.requests, data.zoned_services, data.decisions
    ).orderBy("list_order")
    assert top_services.select("service_id", "score").collect() == [
        (1, 100),
        (2, 85),
        (6, 85),
        (7, 70),
    ]
    counts = matching.count_candidates(
        data.requests, data.zoned_services, data.decisions
    )
    assert counts.collect() == [(1, 4, 2, 1, 1, 3, 100)]


def test_request_with_most_services_decided_still_gets_top_ten(
    results, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    input_dir = write_tables(
        tmp_path,
        app_users=[dict(ageb=TRACT)],
        care_services=[
            dict(tarifa_min=90 + i // 200, tarifa_max=130) for i in range(1500)
        ],
        care_requests=[dict(ageb=TRACT), dict(ageb=NEXT_TRACT), {}],
        match_decisions=[
            dict(servicio_id=service_id)
            for service_id in range(1, 1300)
            if service_id != 700
        ],
    )
    for name in ("match_top_services", "match_candidate_counts"):
        assert_same_rows(
            results.table(input_dir, name),
            run_statement(load_statements()[name], input_dir),
        )


def test_matching_dense_tract_avoids_cartesian_product(spark):
    """Joining 40,000 requests to 40,000 services that all match would produce 1.6 billion pairs."""
    ids = spark.range(40_000)
    services = ids.selectExpr(
        "id AS service_id",
        "'comidas' AS offered_type",
        f"'{TRACT}' AS service_zone",
        "int(id % 90) AS tariff_min",
        "int(100 + id % 7) AS tariff_max",
    )
    requests = ids.selectExpr(
        "id AS request_id",
        "'comidas' AS wanted_type",
        f"'{TRACT}' AS request_zone",
        "'abierta' AS request_state",
        "int(id % 90) AS budget_min",
        "200 AS budget_max",
    )
    decisions = exports.decisions(source(spark, "match_decisions"))
    top_services = matching.get_top_services(requests, services, decisions, limit=2)
    assert sorted(
        top_services.groupBy("service_id", "list_order").count().collect()
    ) == [(0, 1, 40_000), (90, 2, 40_000)]
    counts = matching.count_candidates(requests, services, decisions)
    assert counts.select("candidates").distinct().collect() == [(40_000,)]


def test_agreed_rate_is_midpoint_of_price_overlap(spark):
    ranges = [
        (90, 130, 100, 130),
        (90, 111, 100, 130),
        (10, 20, 100, 130),
        (90, 100, 100, 130),
    ]
    pairs = create_small_dataframe(
        spark, ranges, "budget_min int, budget_max int, tariff_min int, tariff_max int"
    )
    assert [row[0] for row in pairs.selectExpr(rules.AGREED_RATE).collect()] == [
        115,
        105,
        100,
        100,
    ]


def test_parse_time_slots(spark):
    cases = {
        "Mañanas, tardes": ["mañana", "tarde"],
        "noches y\u00a0Fines de semanas; noche//": ["fines de semanas", "noche"],
        "hoy ya": ["hoy ya"],
        None: [],
    }
    df = create_small_dataframe(spark, [(text,) for text in cases], "text string")
    assert [
        row[0] for row in df.select(rules.parse_time_slots("text")).collect()
    ] == list(cases.values())


def test_ledger_deduplicates_entries(market):
    data = market(work_hours=[{}, {}, {}, dict(id=1)])
    assert data.ledger.select(*links.LEDGER_COLUMNS).collect() == [
        (1, 3, 0, 6, 115, 690, "to_confirm")
    ]


def test_rejected_link_has_no_current_step(market):
    data = market(
        match_decisions=[{}, dict(estado="rechazada")],
        follow_ups=[dict(tipo="evaluacion")],
    )
    steps = (
        links.build_timeline(data.ledger, data.follow_ups)
        .orderBy("step_order")
        .collect()
    )

    def get_statuses(link_id, side):
        return " ".join(
            step.status
            for step in steps
            if (step.link_id, step.side) == (link_id, side)
        )

    assert get_statuses(1, "requester") == "done done current pending pending done"
    assert get_statuses(1, "carer") == "done done current pending pending pending"
    assert get_statuses(2, "carer") == "done pending pending pending pending pending"


def test_contacts_are_visible_only_on_accepted_links(market):
    data = market(
        app_users=[{}, {}],
        match_decisions=[{}, dict(estado="pendiente"), dict(estado="rechazada")],
    )
    sent = (
        links.build_inboxes(data.links, data.users)
        .where("box = 'sent'")
        .orderBy("list_order")
    )
    assert sent.select("link_id", "contact").collect() == [
        (3, None),
        (2, None),
        (1, "someone@example.org"),
    ]


def test_confirmation_is_idempotent_and_preserves_earlier_dates(
    spark, market, tmp_path
):
    days = [date(2026, 1, 31), date(2026, 2, 1), date(2999, 1, 1)]
    entries = [
        *(dict(fecha=day) for day in days),
        dict(vinculacion_id=2),
        dict(confirmada_contratante=True),
    ]
    data = market(match_decisions=[{}, dict(estado="pendiente")], work_hours=entries)
    table = confirmation.get_hours_table(spark, str(tmp_path))
    for as_of in (days[0], days[0], days[1]):
        confirmation.insert_new_entries(table, data.hours)
        confirmation.confirm_completed_hours(table, data.decisions, as_of)
    actual = {
        entry_id: (row.confirmed, row.confirmed_on)
        for entry_id, row in collect_by_key(table.read(), "entry_id").items()
    }
    assert actual == {
        1: (True, days[0]),
        2: (True, days[1]),
        3: (False, None),
        4: (False, None),
        5: (True, None),
    }


def test_monitoring_matches_reference_sql_and_uses_zone_break_even(results, data_dir):
    months, appraisal = results.frames(
        data_dir, "programme_monitoring", "zone_programme_appraisal"
    )
    expected = run_statement(load_statements()["programme_months"], data_dir)
    assert_same_rows(
        results.table(data_dir, "programme_monitoring").select(expected.column_names),
        expected,
    )
    realistic = appraisal.query(
        "scenario == 'realistic' and indicator == 'break_even_families'"
    )
    break_even = months.municipality_key.map(
        realistic.set_index("municipality_key").value
    )
    assert months.break_even_families.tolist() == pytest.approx(
        break_even.tolist(), nan_ok=True
    )
    assert (
        months.at_break_even.tolist()
        == (months.active_families >= break_even)
        .where(break_even.notna(), None)
        .tolist()
    )
