"""Test that the small-pool and large-pool matching paths agree, and that small pools avoid most of the shuffle."""

import random
from datetime import timedelta

import pytest

from areastat.marketplace import matching
from areastat.operators import joins
from areastat.plans.market import Market
from areastat.plans.statements import load_statements
from tests.support.compare import assert_same_rows, run_statement
from tests.support.results import count_shuffled_rows, settings
from tests.support.tables import NEW_YEAR, source, write_tables

TRACT = "0900700010011"
NEXT_TRACT = "090070001002A"
FAR_TRACT = "0901500010011"
SCATTERED_ROWS = 3000


def make_market(spark, **tables):
    return Market(spark, lambda name: source(spark, name, *tables.get(name, ())))


def generate_market_tables(zones, num_rows):
    """Generate equally sized market tables with random prices and dates, spread across the given zones."""
    rng = random.Random(1)

    def generate_terms(prefix):
        min_price = rng.randrange(60, 140, 5)
        created_at = NEW_YEAR + timedelta(days=rng.randrange(30))
        return {
            f"{prefix}_min": min_price,
            f"{prefix}_max": min_price + rng.randrange(0, 80, 5),
            "creado_en": created_at,
        }

    return {
        "app_users": [dict(ageb=rng.choice(zones)) for _ in range(num_rows)],
        "care_services": [
            dict(cuidadora_id=i + 1, **generate_terms("tarifa"))
            for i in range(num_rows)
        ],
        "care_requests": [
            dict(ageb=rng.choice(zones), **generate_terms("presupuesto"))
            for _ in range(num_rows)
        ],
        "match_decisions": [
            dict(
                solicitud_id=rng.randint(1, num_rows // 10),
                servicio_id=rng.randint(1, num_rows),
            )
            for _ in range(num_rows)
        ],
    }


@pytest.fixture
def scattered(spark):
    """Return a market spread across 50 small municipalities."""
    zones = [
        f"09{municipality:03}0001{tract:04}"
        for municipality in range(50)
        for tract in range(10)
    ]
    return make_market(spark, **generate_market_tables([*zones, None], SCATTERED_ROWS))


@pytest.fixture(params=[joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"])
def mixed_dir(request, tmp_path, monkeypatch):
    """Write tables for a large municipality (one large, one small tract), a small municipality and unknown zones."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", request.param)
    monkeypatch.setattr(matching, "_MOST_COMPARED", 90)
    monkeypatch.setattr(matching, "_MOST_RANKED", 90)
    monkeypatch.setattr(matching, "_MANY_DECISIONS", 12)
    monkeypatch.setattr(matching, "_REQUESTS_PER_SHARE", 10)
    return write_tables(
        tmp_path,
        **generate_market_tables(
            [*[TRACT] * 5, NEXT_TRACT, FAR_TRACT, "09015", "09", "", None], 330
        ),
    )


@pytest.fixture
def odd_market(spark):
    """Return a market with null and duplicate IDs, and missing zones, types, owners, budgets and timestamps."""
    next_day = NEW_YEAR + timedelta(days=1)
    services = [
        dict(id=1),
        dict(id=1),
        dict(id=2, cuidadora_id=2, tarifa_max=140),
        dict(id=3, tipo_cuidado=None),
    ]
    services += [
        dict(id=4, cuidadora_id=None, tarifa_min=110),
        dict(id=5, cuidadora_id=3, creado_en=None),
    ]
    services += [dict(id=6, tarifa_min=95, creado_en=next_day)]
    requests = [
        dict(id=1, ageb=TRACT),
        dict(id=1, ageb=FAR_TRACT),
        dict(id=2, ageb=""),
        dict(id=None, ageb=TRACT),
    ]
    requests += [
        dict(id=3, ageb=TRACT, tipo_cuidado=None),
        dict(id=4, ageb=FAR_TRACT, creado_en=None),
    ]
    requests += [
        dict(id=5, ageb=NEXT_TRACT),
        dict(id=6, ageb=TRACT, presupuesto_max=None),
    ]
    requests += [dict(id=7, ageb=TRACT, presupuesto_min=None, presupuesto_max=120)]
    return make_market(
        spark,
        app_users=[dict(ageb=zone) for zone in (TRACT, "", FAR_TRACT)],
        care_services=services,
        care_requests=requests,
        match_decisions=[
            dict(solicitud_id=None),
            dict(servicio_id=None),
            dict(solicitud_id=5),
            dict(solicitud_id=5),
        ],
    )


def test_suggestions_have_bounded_shuffle_for_small_pools(spark, scattered):
    def run_query():
        matching.ServiceFinder(scattered.zoned_services).best_for(
            scattered.requests
        ).collect()

    assert count_shuffled_rows(spark, run_query) < 20 * SCATTERED_ROWS


def test_suggestions_match_brute_force_for_small_and_large_pools(spark, mixed_dir):
    market = Market.open(spark, mixed_dir)
    reference_sql = f"""SELECT DISTINCT ON (id) id AS request_id, service_id, score
                      FROM care_requests LEFT JOIN ({load_statements()['scored_pairs']})
                           ON request_id = id AND existed AND score IS NOT NULL
                      ORDER BY score DESC, tarifa_min, service_id"""
    suggestions = matching.ServiceFinder(market.zoned_services).best_for(
        market.requests
    )
    assert_same_rows(suggestions.toArrow(), run_statement(reference_sql, mixed_dir))


def test_cheaper_service_without_zone_wins_tie_with_nearby_service(spark):
    market = make_market(
        spark,
        app_users=[dict(ageb=NEXT_TRACT)],
        care_services=[dict(tarifa_max=160), dict(cuidadora_id=9, tarifa_min=95)],
        care_requests=[dict(ageb=TRACT)],
    )
    assert matching.ServiceFinder(market.zoned_services).best_for(
        market.requests
    ).collect() == [(1, 2, 70)]


def test_suggestions_handle_nulls_duplicates_and_empty_input(odd_market):
    services = odd_market.zoned_services
    requests = odd_market.requests
    finder = matching.ServiceFinder(services)
    assert finder.best_for(requests).orderBy("request_id").collect() == [
        (None, None, None),
        (1, 1, 100),
        (1, 1, 100),
        (2, 1, 70),
        (3, None, None),
        (4, 5, 100),
        (5, 1, 85),
        (6, None, None),
        (7, 1, None),
    ]
    assert finder.best_for(requests.limit(0)).collect() == []
    unmatched = matching.ServiceFinder(services.limit(0)).best_for(requests)
    assert unmatched.select("service_id", "score").collect() == [(None, None)] * 9


def test_top_services_have_bounded_shuffle_for_small_pools(spark, scattered):
    def run_query():
        matching.get_top_services(
            scattered.requests, scattered.zoned_services, scattered.decisions
        ).collect()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(spark, run_query) < 30 * SCATTERED_ROWS


def test_top_services_match_brute_force_for_small_and_large_pools(results, mixed_dir):
    expected = run_statement(load_statements()["match_top_services"], mixed_dir)
    assert_same_rows(results.table(mixed_dir, "match_top_services"), expected)


@pytest.mark.parametrize(
    ("decided_rows", "request_copies"),
    [([dict(id=1), dict(id=1, tarifa_min=105)], 1), ([dict(id=1)], 2)],
)
def test_duplicate_ids_in_decided_pair_do_not_displace_next_best_service(
    spark, decided_rows, request_copies
):
    market = make_market(
        spark,
        app_users=[dict(ageb=TRACT), dict(ageb=NEXT_TRACT)],
        care_services=[*decided_rows, dict(id=2, cuidadora_id=2, tarifa_min=95)],
        care_requests=[dict(id=1, ageb=TRACT)] * request_copies,
        match_decisions=[{}],
    )
    top_services = matching.get_top_services(
        market.requests, market.zoned_services, market.decisions, limit=1
    )
    assert top_services.collect() == [(1, 2, 1, 85, 25, 40)]


def test_top_services_handle_nulls_duplicates_and_empty_input(odd_market):
    requests = odd_market.requests
    services = odd_market.zoned_services
    decisions = odd_market.decisions
    services_by_request = {}
    for row in (
        matching.get_top_services(requests, services, decisions, limit=4)
        .orderBy("list_order")
        .collect()
    ):
        services_by_request.setdefault(row.request_id, []).append(row.service_id)
    assert services_by_request == {
        None: [6, 1, 1, 4],
        1: [6, 1, 1, 5],
        2: [6, 1, 1, 5],
        4: [5, 4, 2],
        5: [6, 4, 2],
    }
    assert (
        matching.get_top_services(requests.limit(0), services, decisions).collect()
        == []
    )
    assert (
        matching.get_top_services(requests, services.limit(0), decisions).collect()
        == []
    )
