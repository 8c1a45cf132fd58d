"""Rank and count the candidate services for each request without generating all pairs.

A busy municipality has many requests and many services, and most of their pairs match.
Three techniques keep the work proportional to the input size:

* **Pools** turn the zone rule into an equi-join. A service belongs to its tract and municipality
  pools, or to the unknown-zone pool, and always to the global pool. A request searches its tract,
  municipality and unknown-zone pools, or the global pool if it has no zone.
* **Tariff blocks** turn the price rule into an equi-join. A pool's services are indexed by range
  blocks of their maximum tariff. A request probes the blocks covering its budget and those above it.
  All services in a block earn the same price points, so only the first few by minimum tariff can
  be among the request's top results, and only those are fetched.
* **Shortlists** hold the top services for one pool and budget. Requests with the same pool and
  budget reuse the shortlist, so the cost per request falls as a pool gets busier.

Block indexing replicates every service and request many times, which only pays off in large pools.
``_ServicePools`` separates those from small pools, whose services are compared directly with each request.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.concurrency import map_concurrently
from areastat.functions.expressions import recode, sums
from areastat.functions.territory import KEY_LENGTHS
from areastat.marketplace import rules
from areastat.marketplace.exports import OPEN
from areastat.marketplace.rules import (
    FULL,
    PARTIAL,
    PRICE_POINTS,
    SCORE,
    TYPE_POINTS,
    UNKNOWN,
    ZONE_POINTS,
)
from areastat.operators.blocks import RangeBlockIndex
from areastat.operators.joins import hint_join_by_size, flag_key_exists
from areastat.operators.ordered import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from areastat.operators.reshape import repartition_by_hash, union_all, expand_rows
from areastat.workspace import materialize

DEFAULT_LIMIT = 10

_POOL_KEYS = ["care_type", "reach", "area"]
_BLOCK_KEYS = [*_POOL_KEYS, "block"]
_SEARCH_KEYS = [*_POOL_KEYS, "budget_min", "budget_max"]
_SHARD_KEYS = ["pool_id", "share"]
_PAIR_KEYS = ["request_id", "service_id"]
_SERVICE_ORDER = ["tariff_min", "service_id"]
_SERVICE_COLUMNS = [*_SERVICE_ORDER, "tariff_max", "service_zone"]
_REQUEST_COLUMNS = ["request_id", "request_zone", "budget_min", "budget_max"]
_POINTS_EXPRS = [f"{ZONE_POINTS} AS zone_points", f"{PRICE_POINTS} AS price_points"]
_TOTAL_SCORE = f"{TYPE_POINTS} + zone_points + price_points"
# Ranked lists are joined by page to spread a request with many decisions across tasks.
_PAGE_SIZE = 16
# A row with pool keys counts as this many narrow rows, which limits a broadcast to tens of megabytes.
_ROW_WIDTH = 4
# Requests with more decisions than this are processed separately to avoid raising the search depth for the rest.
_MANY_DECISIONS = 100
# Up to this pool size, finding the best service by direct comparison is cheaper than probing tariff blocks.
_MOST_COMPARED = 1000
# Top-N ranking has to sort all pairs, so its threshold is lower.
_MOST_RANKED = 250
# A small pool's requests are salted into shards of about this size, which bounds the pairs per join key.
_REQUESTS_PER_SHARE = 1000

_TRACT, _MUNICIPALITY, _NO_ZONE, _EVERYWHERE = range(4)


def _pool(reach: int, area: str = "''") -> str:
    return f"struct({reach} AS reach, {area} AS area)"


def _municipality(zone: str) -> str:
    return f"left({zone}, {KEY_LENGTHS['municipality']})"


def _local_pools(zone: str) -> str:
    return f"{_pool(_TRACT, zone)}, {_pool(_MUNICIPALITY, _municipality(zone))}"


def _assign_service_pools(services: DataFrame) -> DataFrame:
    pools = f"""IF(service_zone IS NULL, array({_pool(_NO_ZONE)}, {_pool(_EVERYWHERE)}),
                                         array({_local_pools('service_zone')}, {_pool(_EVERYWHERE)}))"""
    return services.selectExpr("*", "offered_type AS care_type", f"inline({pools})")


def _assign_request_pools(requests: DataFrame) -> DataFrame:
    pools = f"""IF(request_zone IS NULL, array({_pool(_EVERYWHERE)}),
                                         array({_local_pools('request_zone')}, {_pool(_NO_ZONE)}))"""
    return requests.selectExpr("*", "wanted_type AS care_type", f"inline({pools})")


class _ServicePools:
    """Splits service pools into small ones (up to ``max_small_size`` services) and large, block-indexed ones.

    The unknown-zone and global pools serve requests from any area and are always treated as large.
    So is any pool containing a null or duplicate service id, or a null minimum tariff.
    """

    def __init__(self, services: DataFrame, max_small_size: int, *extra_columns: str):
        self._offer = [*_SERVICE_COLUMNS, *extra_columns]
        self.services = materialize(services.select("offered_type", *self._offer))
        duplicate_ids = materialize(
            self.services.groupBy("service_id").count().where("count > 1")
        )
        flagged = flag_key_exists(
            self.services,
            hint_join_by_size(duplicate_ids, duplicate_ids.count()),
            "service_id",
            "is_repeated",
        )
        is_large = f"""count(*) > {max_small_size} OR reach IN ({_NO_ZONE}, {_EVERYWHERE})
                         OR any(is_repeated OR service_id IS NULL OR tariff_min IS NULL) AS is_crowded"""
        pools = (
            _assign_service_pools(flagged).groupBy(*_POOL_KEYS).agg(F.expr(is_large))
        )
        large_pools = materialize(pools.where("is_crowded").select(*_POOL_KEYS))
        self._crowded = hint_join_by_size(large_pools, large_pools.count())

    def pairs(self, requests: DataFrame, *extra_columns: str) -> DataFrame:
        """Join each request to the affordable services in its small pool. ``place`` is their ``_SERVICE_ORDER`` rank.

        The result is partitioned by ``_SHARD_KEYS``. Include those keys when grouping to avoid a shuffle.
        """
        pooled_requests = _assign_request_pools(requests)
        requested_pools = self._asked(pooled_requests)
        shard_expr = "pmod(xxhash64(request_id), shares) AS share"
        sharded_requests = pooled_requests.join(requested_pools, _POOL_KEYS).selectExpr(
            "pool_id", shard_expr, *_REQUEST_COLUMNS, *extra_columns
        )
        replicated_services = (
            _assign_service_pools(self.services)
            .join(requested_pools, _POOL_KEYS)
            .selectExpr(
                "pool_id", "explode(sequence(0L, shares - 1)) AS share", *self._offer
            )
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy(*_SHARD_KEYS).orderBy(*_SERVICE_ORDER)
                ),
            )
        )
        joined = repartition_by_hash(sharded_requests, *_SHARD_KEYS).join(
            replicated_services.hint("merge"), _SHARD_KEYS
        )
        not_below_budget = "tariff_max >= budget_min OR tariff_max > budget_max"
        return joined.where(f"tariff_min <= budget_max AND ({not_below_budget})")

    def to_shelve(self) -> DataFrame:
        """Return one row per service and large pool for block indexing. The global pool ignores the service's zone."""
        pooled_services = (
            _assign_service_pools(self.services)
            .join(self._crowded, _POOL_KEYS, "semi")
            .select(*_POOL_KEYS, *self._offer)
        )
        return pooled_services.withColumn(
            "service_zone", F.expr(f"IF(reach = {_EVERYWHERE}, NULL, service_zone)")
        )

    def still_searching(
        self, requests: DataFrame, guaranteed_scores: DataFrame
    ) -> DataFrame:
        """Return one row per request and large pool that could match or beat the request's guaranteed ``score``."""
        thresholds = guaranteed_scores.groupBy("request_id").agg(
            F.expr("max(score) AS reached")
        )
        zone_points = f"CASE reach WHEN {_TRACT} THEN {FULL} WHEN {_MUNICIPALITY} THEN {PARTIAL} ELSE {UNKNOWN} END"
        return (
            _assign_request_pools(
                repartition_by_hash(requests, "request_id").join(
                    thresholds, "request_id", "left"
                )
            )
            .where(
                f"reached IS NULL OR reached <= {TYPE_POINTS} + {zone_points} + {FULL}"
            )
            .join(self._crowded, _POOL_KEYS, "semi")
        )

    def _asked(self, pooled_requests: DataFrame) -> DataFrame:
        """Return the small pools that have requests, with a ``pool_id`` and a shard count (``shares``).

        A small municipality pool replaces its tract pools, so each request has at most one small pool.
        """
        large_municipalities = self._crowded.where(
            f"reach = {_MUNICIPALITY}"
        ).selectExpr("care_type", "area AS municipality", "true AS divided")
        requested_pools = materialize(
            pooled_requests.join(self._crowded, _POOL_KEYS, "anti")
            .withColumn("municipality", F.expr(_municipality("area")))
            .join(large_municipalities, ["care_type", "municipality"], "left")
            .where(f"reach = IF(divided, {_TRACT}, {_MUNICIPALITY})")
            .groupBy(*_POOL_KEYS)
            .agg(F.expr(f"ceil(count(*) / {_REQUESTS_PER_SHARE}) AS shares"))
            .withColumn("pool_id", F.monotonically_increasing_id())
        )
        return hint_join_by_size(requested_pools, requested_pools.count() * _ROW_WIDTH)


def _assign_tariff_blocks(
    pooled_services: DataFrame, tariff_index: RangeBlockIndex, *extra_columns: str
) -> DataFrame:
    return tariff_index.holding(pooled_services).select(
        *_BLOCK_KEYS, *_SERVICE_COLUMNS, *extra_columns
    )


def _expand_budgets_to_blocks(
    budgets: DataFrame, tariff_index: RangeBlockIndex
) -> DataFrame:
    return tariff_index.covering(
        budgets, [("budget_min", "budget_max"), ("budget_max + 1L", None)]
    )


def _join_top_entries(
    queries: DataFrame, ranked_lists: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each query to the entries of its ranked list whose ``position`` is at most the query's ``depth``."""
    pages = queries.selectExpr(
        "*", f"explode(sequence(0L, (depth - 1) div {_PAGE_SIZE})) AS page"
    )
    entries = materialize(
        ranked_lists.selectExpr("*", f"(position - 1) div {_PAGE_SIZE} AS page")
    )
    joined = pages.join(
        hint_join_by_size(entries, entries.count() * _ROW_WIDTH), [*keys, "page"]
    )
    return joined.where("position <= depth").drop("page", "position")


def _build_shortlists(
    pooled_requests: DataFrame, pools: _ServicePools, max_depth: int, prune_blocks: bool
) -> DataFrame:
    """Compute the top services once per distinct pool and budget.

    With ``prune_blocks``, meant for a small number of requests, only the probed blocks are ranked,
    each to the depth that its probes need.
    """
    tariff_index = RangeBlockIndex(pools.services, "tariff_max")
    searches = repartition_by_hash(
        materialize(
            pooled_requests.groupBy(*_SEARCH_KEYS).agg(F.expr("max(depth) AS depth"))
        ),
        *_SEARCH_KEYS,
    )
    # Services with the same maximum tariff map to the same blocks, so only the top ones need to be indexed.
    top_per_tariff = top_n_per_group(
        pools.to_shelve(),
        [*_POOL_KEYS, "tariff_max"],
        _SERVICE_ORDER,
        max_depth,
        "position",
    )
    probes = _expand_budgets_to_blocks(searches, tariff_index)
    indexed_services = _assign_tariff_blocks(
        repartition_by_hash(top_per_tariff, "service_id"), tariff_index
    )
    if prune_blocks:
        indexed_services = indexed_services.join(
            materialize(
                probes.groupBy(*_BLOCK_KEYS).agg(F.expr("max(depth) AS needed"))
            ),
            _BLOCK_KEYS,
        )
    top_per_block = top_n_per_group(
        indexed_services, _BLOCK_KEYS, _SERVICE_ORDER, max_depth, "position"
    )
    block_entries = (
        top_per_block.where("position <= needed").drop("needed")
        if prune_blocks
        else top_per_block
    )
    candidates = _join_top_entries(probes, block_entries, _BLOCK_KEYS).where(
        "tariff_min <= budget_max"
    )
    ranked = top_n_per_group(
        candidates,
        _SEARCH_KEYS,
        [F.expr(PRICE_POINTS).desc(), *_SERVICE_ORDER],
        max_depth,
        "position",
    )
    return ranked.where("position <= depth").drop("depth", "block")


def _filter_open_requests(requests: DataFrame) -> DataFrame:
    return requests.where(f"request_state = '{OPEN}'")


def _decided_pairs(decisions: DataFrame) -> DataFrame:
    return decisions.select("request_id", "service_id").distinct()


def get_top_services(
    requests: DataFrame,
    services: DataFrame,
    decisions: DataFrame,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top ``limit`` undecided services for each open request, ranked by score, minimum tariff and id."""
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}.")
    decided = materialize(_decided_pairs(decisions))
    # In the worst case every decided service ranks at the top of a block, so over-fetch by that many.
    depths = decided.groupBy("request_id").agg(F.expr(f"count(*) + {limit} AS depth"))
    open_requests = (
        _filter_open_requests(requests)
        .dropna(subset=["budget_min", "budget_max"])
        .select(*_REQUEST_COLUMNS, "wanted_type")
    )
    requests_with_depth = open_requests.join(depths, "request_id", "left").fillna(
        {"depth": limit}
    )
    # Add a row id so that rows with a duplicate request id are each searched to the full depth.
    requests_with_depth = materialize(
        requests_with_depth.withColumn("row_id", F.monotonically_increasing_id())
    )
    needs_deep_search = F.expr(f"depth > {limit + _MANY_DECISIONS}")
    max_depths = dict(
        requests_with_depth.groupBy(needs_deep_search).agg(F.max("depth")).collect()
    ) or {False: limit}
    pools = _ServicePools(services, _MOST_RANKED)

    def match_requests(deep_search: bool) -> DataFrame:
        batch = requests_with_depth.where(needs_deep_search == deep_search)
        small_pool_candidates = _candidates_from_small_pools(
            batch, pools, max_depths[deep_search]
        )
        cutoff_scores = small_pool_candidates.where("is_last").selectExpr(
            "request_id", f"{_TOTAL_SCORE} AS score"
        )
        pooled_requests = materialize(
            pools.still_searching(batch, cutoff_scores).select(
                *_POOL_KEYS, *_REQUEST_COLUMNS, "depth"
            )
        )
        shortlisted = _candidates_from_shortlists(
            pooled_requests,
            _build_shortlists(
                pooled_requests, pools, max_depths[deep_search], deep_search
            ),
        )
        return _rank_undecided_candidates(
            batch,
            small_pool_candidates.drop("is_last").unionByName(shortlisted),
            decided,
            limit,
            deep_search,
        )

    return union_all(
        map_concurrently(requests.sparkSession, match_requests, sorted(max_depths))
    )


def _candidates_from_small_pools(
    requests: DataFrame, pools: _ServicePools, max_depth: int
) -> DataFrame:
    """Return the top ``depth`` services in each request's small pool. ``is_last`` flags the one at rank ``depth``."""
    pairs = pools.pairs(requests, "row_id", "depth")
    scored = pairs.selectExpr(
        *_SHARD_KEYS, "row_id", "request_id", "depth", *_SERVICE_ORDER, *_POINTS_EXPRS
    )
    ranked = top_n_per_group(
        scored,
        ["row_id", *_SHARD_KEYS],
        [F.expr(_TOTAL_SCORE).desc(), *_SERVICE_ORDER],
        max_depth,
        "position",
    )
    top_candidates = ranked.where("position <= depth").withColumn(
        "is_last", F.expr("position = depth")
    )
    return materialize(top_candidates.drop(*_SHARD_KEYS, "row_id", "depth", "position"))


def _candidates_from_shortlists(
    pooled_requests: DataFrame, shortlists: DataFrame
) -> DataFrame:
    # Services in the request's own tract are also in the municipality pool. Exclude them there to avoid duplicates.
    is_tract_duplicate = f"reach = {_MUNICIPALITY} AND service_zone = request_zone"
    candidates = _join_top_entries(pooled_requests, shortlists, _SEARCH_KEYS).where(
        f"NOT ({is_tract_duplicate})"
    )
    return candidates.selectExpr("request_id", *_SERVICE_ORDER, *_POINTS_EXPRS)


def _rank_undecided_candidates(
    requests: DataFrame,
    candidates: DataFrame,
    decided: DataFrame,
    limit: int,
    deep_search: bool,
) -> DataFrame:
    if deep_search:
        # Joining on both ids spreads a request with many decisions across tasks.
        undecided = candidates.join(decided, _PAIR_KEYS, "left_anti")
    else:
        # With few decisions, union them with the candidates so that filtering and ranking share one shuffle.
        decision_flags = (
            decided.dropna()
            .join(requests, "request_id", "semi")
            .withColumn("decided", F.lit(True))
        )
        combined = repartition_by_hash(
            candidates.unionByName(decision_flags, allowMissingColumns=True),
            "request_id",
        )
        flagged = combined.withColumn(
            "decided", F.bool_or("decided").over(Window.partitionBy(*_PAIR_KEYS))
        )
        undecided = flagged.where("decided IS NULL")
    scored = undecided.withColumn("score", F.expr(_TOTAL_SCORE))
    top_candidates = top_n_per_group(
        scored, ["request_id"], [F.desc("score"), *_SERVICE_ORDER], limit, "position"
    )
    return top_candidates.selectExpr(
        "request_id",
        "service_id",
        "int(position) AS list_order",
        "score",
        "zone_points",
        "price_points",
    )


def _filter_running_best(services: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the services that ranked first in their group when created. No other service can ever rank first."""
    sort_key = f"struct({', '.join(_SERVICE_ORDER)})"
    with_running_min = with_running_aggregates(
        services,
        keys,
        ["offered_at", *_SERVICE_ORDER],
        {"leader": RunningAggregate("min", sort_key)},
    )
    return with_running_min.where("leader.service_id <=> service_id").drop("leader")


class ServiceFinder:
    """Finds the best service as of each request's creation time. Reusable across batches of requests."""

    def __init__(self, services: DataFrame):
        self._pools = _ServicePools(services, _MOST_COMPARED, "offered_at")
        self._tariffs = RangeBlockIndex(self._pools.services, "tariff_max")
        # Services with the same maximum tariff map to the same blocks, so only the running best need to be indexed.
        best_per_tariff = repartition_by_hash(
            _filter_running_best(self._pools.to_shelve(), [*_POOL_KEYS, "tariff_max"]),
            "service_id",
        )
        best_per_block = _filter_running_best(
            _assign_tariff_blocks(best_per_tariff, self._tariffs, "offered_at"),
            _BLOCK_KEYS,
        ).where("service_id IS NOT NULL")
        offer_expr = f"struct({', '.join(_SERVICE_COLUMNS)}) AS offer"
        self._leaders = materialize(
            best_per_block.selectExpr(*_BLOCK_KEYS, "offered_at AS moment", offer_expr)
        )
        blocks = materialize(self._leaders.select(*_BLOCK_KEYS).distinct())
        self._shelves = hint_join_by_size(blocks, blocks.count())

    def leaders_for(self, requests: DataFrame) -> DataFrame:
        """Return a small set of scored candidates that includes each request's best service.

        At request time, each ranked first in a probed block or among equally scored services in the small pool.
        """
        small_pool_candidates = materialize(
            self._pools.pairs(requests, "requested_at")
            .where("offered_at IS NULL OR offered_at <= requested_at")
            .groupBy(*_SHARD_KEYS, "request_id", F.expr(f"{SCORE} AS score"))
            .agg(
                F.expr("min(tariff_min) AS tariff_min"),
                F.expr("min_by(service_id, place) AS service_id"),
            )
            .drop(*_SHARD_KEYS)
        )
        block_candidates = self._shelf_leaders(
            self._pools.still_searching(requests, small_pool_candidates)
        ).where("tariff_min <= budget_max")
        return small_pool_candidates.unionByName(
            block_candidates.selectExpr(
                "request_id", *_SERVICE_ORDER, f"{SCORE} AS score"
            )
        )

    def best_for(self, requests: DataFrame) -> DataFrame:
        """Return one row per request with its best service and score; both are null if nothing matches."""
        requests = materialize(
            requests.select(*_REQUEST_COLUMNS, "wanted_type", "requested_at")
        )
        best_matches = top_n_per_group(
            self.leaders_for(requests),
            ["request_id"],
            [F.desc("score"), *_SERVICE_ORDER],
            1,
            "position",
        )
        return requests.join(best_matches, "request_id", "left").select(
            "request_id", "service_id", "score"
        )

    def _shelf_leaders(self, pooled_requests: DataFrame) -> DataFrame:
        """Return the best service as of request time for each request and probed block.

        This as-of join unions probes and services into one timeline per block and takes a running minimum,
        so the cost per request does not depend on how often the best service has changed.
        """
        probes = _expand_budgets_to_blocks(pooled_requests, self._tariffs).selectExpr(
            *_BLOCK_KEYS, "requested_at AS moment", *_REQUEST_COLUMNS
        )
        probes = materialize(probes.join(self._shelves, _BLOCK_KEYS, "semi"))
        best_per_block = self._leaders.join(
            hint_join_by_size(probes.select(*_BLOCK_KEYS).distinct(), probes.count()),
            _BLOCK_KEYS,
            "semi",
        )
        timeline = probes.unionByName(best_per_block, allowMissingColumns=True)
        order = ["moment", F.asc_nulls_first("request_id")]
        with_running_min = with_running_aggregates(
            timeline, _BLOCK_KEYS, order, {"leader": RunningAggregate("min", "offer")}
        )
        return with_running_min.where(
            "request_id IS NOT NULL AND leader IS NOT NULL"
        ).select(*probes.columns, "leader.*")


def count_candidates(
    requests: DataFrame, services: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Count the undecided services matching each open request, by zone and price, and report their best score."""
    open_requests = _filter_open_requests(requests)
    decided_adjustments = (
        materialize(_decided_pairs(decisions))
        .join(open_requests, "request_id")
        .join(services, "service_id")
        .where(f"wanted_type = offered_type AND {SCORE} IS NOT NULL")
        .selectExpr(
            "request_id",
            f"{ZONE_POINTS} AS zone_points",
            "-1L AS fit",
            f"-bigint({PRICE_POINTS} = {FULL}) AS cheap",
        )
    )
    by_zone = (
        _pool_counts(open_requests, services)
        .unionByName(decided_adjustments)
        .groupBy("request_id", "zone_points")
        .agg(*sums("fit", "cheap"))
    )
    zone_points = {
        "same_tract": FULL,
        "same_municipality": PARTIAL,
        "zone_unknown": UNKNOWN,
    }
    best_price_points = (
        f"CASE WHEN cheap > 0 THEN {FULL} WHEN fit > 0 THEN {PARTIAL} END"
    )
    return by_zone.groupBy("request_id").agg(
        F.expr("sum(fit) AS candidates"),
        *(
            F.expr(f"sum(IF(zone_points = {points}, fit, 0)) AS {name}")
            for name, points in zone_points.items()
        ),
        F.expr("sum(cheap) AS within_budget"),
        F.expr(f"max({TYPE_POINTS} + zone_points + {best_price_points}) AS best_score"),
    )


def _pool_counts(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Return signed partial counts that sum to the ``fit`` and ``cheap`` totals per request and zone points.

    ``fit`` counts services with ``tariff_min <= budget_max`` and ``cheap`` those with ``tariff_max <= budget_max``.
    Both subtract services with ``tariff_max < budget_min``. The counts are cumulative sums over a pool's prices.
    """
    budget_bounds = [("budget_max", "true"), ("budget_min - 1", "false")]
    probes = expand_rows(
        _assign_request_pools(requests),
        ["request_id", *_POOL_KEYS],
        ("price", "is_top"),
        budget_bounds,
    )
    tariff_bounds = [("tariff_min", "1", "0"), ("tariff_max", "0", "1")]
    tariff_events = expand_rows(
        _assign_service_pools(services),
        _POOL_KEYS,
        ("price", "starting", "ending"),
        tariff_bounds,
    )
    counts_by_price = (
        tariff_events.unionByName(
            probes.selectExpr(*_POOL_KEYS, "price", "0 AS starting", "0 AS ending")
        )
        .groupBy(*_POOL_KEYS, "price")
        .agg(*sums("starting", "ending"))
    )
    running_sums = {
        "started": RunningAggregate("sum", "starting"),
        "ended": RunningAggregate("sum", "ending"),
    }
    # The municipality pool includes the tract's services, so subtract them to avoid double counting.
    zone_signs = f"""CASE reach WHEN {_TRACT} THEN map({FULL}, 1, {PARTIAL}, -1)
                            WHEN {_MUNICIPALITY} THEN map({PARTIAL}, 1) ELSE map({UNKNOWN}, 1) END"""
    return (
        probes.join(
            with_running_aggregates(
                counts_by_price, _POOL_KEYS, ["price"], running_sums
            ).hint("merge"),
            [*_POOL_KEYS, "price"],
        )
        .selectExpr("*", f"explode({zone_signs}) AS (zone_points, sign)")
        .selectExpr(
            "request_id",
            "zone_points",
            "sign * IF(is_top, started, -ended) AS fit",
            "sign * IF(is_top, ended, -ended) AS cheap",
        )
    )


def explain_matches(
    decisions: DataFrame, requests: DataFrame, services: DataFrame
) -> DataFrame:
    """Break down each decided pair by match criterion. The schedule is informational and does not affect the score."""
    pairs = decisions.join(
        requests.withColumn("wanted_slots", rules.parse_time_slots("schedule")),
        "request_id",
    ).join(
        services.withColumn("offered_slots", rules.parse_time_slots("availability")),
        "service_id",
    )
    both_have_slots = "size(wanted_slots) > 0 AND size(offered_slots) > 0"
    return pairs.select(
        "decision_id",
        F.expr("wanted_type = offered_type AS same_type"),
        F.coalesce(recode(ZONE_POINTS, rules.FIT_LABELS), F.lit("none")).alias(
            "zone_fit"
        ),
        F.coalesce(recode(PRICE_POINTS, rules.FIT_LABELS), F.lit("none")).alias(
            "price_fit"
        ),
        F.expr(f"IF(wanted_type = offered_type, {SCORE}, NULL) AS score"),
        "wanted_slots",
        "offered_slots",
        F.expr(
            f"IF({both_have_slots}, arrays_overlap(wanted_slots, offered_slots), NULL) AS schedule_fits"
        ),
    )
