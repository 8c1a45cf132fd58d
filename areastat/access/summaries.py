"""Tract-level results aggregated by state and municipality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.concurrency import run_concurrently
from areastat.functions.expressions import sums
from areastat.functions.rounding import round_half_up
from areastat.functions.territory import explode_areas
from areastat.operators.joins import flag_key_exists
from areastat.operators.ordered import RunningAggregate, places, with_running_aggregates
from areastat.operators.quantiles import Quantile, exact_quantiles
from areastat.operators.reshape import to_long
from areastat.operators.variance import decompose_variance

# Each funnel stage is a subset of the previous stage.
FUNNEL_STAGES = {
    "analysed": "true",
    "high_load": "high_load",
    "no_childcare": "no_childcare",
    "unsupported": "unsupported",
}


def compute_census_coverage(
    municipalities: DataFrame, tracts: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each municipality's population share in urban tracts and the share of those tracts with coordinates."""
    tract_totals = (
        flag_key_exists(tracts, centroids, "tract_key", "located")
        .groupBy("municipality_key")
        .agg(
            F.expr("count(*) AS tracts"),
            F.expr("coalesce(sum(population), 0) AS tract_population"),
            F.expr("count_if(located) AS located_tracts"),
            F.expr("sum(IF(located, nvl(population, 0), 0)) AS located_people"),
        )
    )
    return municipalities.join(tract_totals, "municipality_key").selectExpr(
        "municipality_key",
        "population",
        "tracts",
        "tract_population",
        "located_tracts",
        "try_divide(100D * tract_population, population) AS pct_in_tracts",
        "try_divide(100D * located_tracts, tracts) AS pct_located",
        "try_divide(100D * located_people, tract_population) AS pct_population_located",
    )


def aggregate_care_deserts(deserts: DataFrame, group_key: str) -> DataFrame:
    """Count tracts, care deserts and the affected population by ``state_key`` or ``municipality_key``."""
    return deserts.groupBy(group_key).agg(
        F.expr("count(*) AS tracts"),
        F.expr("count_if(child_desert) AS child_deserts"),
        F.expr("count_if(elder_desert) AS elder_deserts"),
        F.expr("sum(IF(child_desert, children_0_5, 0)) AS children_in_deserts"),
        F.expr("sum(IF(elder_desert, elders_60, 0)) AS elders_in_deserts"),
    )


def aggregate_deserts_by_municipality(
    deserts: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Aggregate care deserts by municipality and add the census name where available."""
    totals = aggregate_care_deserts(deserts, "municipality_key")
    return totals.join(
        municipalities.select("municipality_key", "name"), "municipality_key", "left"
    ).selectExpr(
        "municipality_key",
        "name",
        *totals.columns[1:],
        "100D * elder_deserts / tracts AS pct_elder_deserts",
    )


def _unpivot_nearby_counts(deserts: DataFrame) -> DataFrame:
    measures = {name: (name,) for name in ("childcare_1km", "elder_care_1km")}
    return to_long(
        deserts, ["state_key", "municipality_key"], ("measure", "nearby"), measures
    )


def decompose_access_variance(deserts: DataFrame) -> DataFrame:
    """Decompose each state's variance in nearby facility counts into between- and within-municipality components."""
    components = decompose_variance(
        _unpivot_nearby_counts(deserts),
        ["state_key", "measure"],
        "municipality_key",
        "nearby",
    )
    return components.withColumnsRenamed({"rows": "tracts", "mean": "mean_count"})


def compute_access_distribution(deserts: DataFrame) -> DataFrame:
    """Compute the mean, dispersion and quartiles of nearby facility counts across each state's tracts."""
    return exact_quantiles(
        _unpivot_nearby_counts(deserts),
        ["state_key", "measure"],
        {
            "p25": Quantile("nearby", 0.25),
            "p50": Quantile("nearby", 0.5),
            "p75": Quantile("nearby", 0.75),
        },
        F.expr("count(*) AS tracts"),
        F.expr("count_if(nearby = 0) AS tracts_without"),
        F.expr("avg(nearby) AS mean_count"),
        F.expr("stddev_samp(nearby) AS std_count"),
        F.expr("min(nearby) AS min_count"),
        F.expr("max(nearby) AS max_count"),
    )


def funnel(tract_access: DataFrame) -> DataFrame:
    """Count tracts and women at each funnel stage, from analysed to unsupported, by state and municipality."""
    stage_exprs = {
        stage: (
            str(order),
            f"IF({condition}, 1, 0)",
            f"IF({condition}, women_15_59, 0)",
        )
        for order, (stage, condition) in enumerate(FUNNEL_STAGES.items(), start=1)
    }
    area_tracts = tract_access.withColumn("area_key", explode_areas())
    return (
        to_long(
            area_tracts,
            ["area_key"],
            ("stage", "stage_order", "tracts", "women"),
            stage_exprs,
        )
        .groupBy("area_key", "stage", "stage_order")
        .agg(*sums("tracts", "women"))
    )


def compute_care_load_spread(tract_access: DataFrame) -> DataFrame:
    """Compute p10, p50, p90 and the p90/p10 ratio of tract care load by state and municipality."""
    loads = tract_access.select("care_load", explode_areas().alias("area_key"))
    quantiles = {
        f"p{percentile}": Quantile("care_load", percentile / 100)
        for percentile in (10, 50, 90)
    }
    area_stats = exact_quantiles(
        loads, ["area_key"], quantiles, F.expr("count(*) AS tracts")
    )
    return area_stats.selectExpr("*", "try_divide(p90, p10) AS spread_ratio")


def _bin_care_loads(tract_access: DataFrame) -> DataFrame:
    """Count tracts per area in each non-empty, unit-width care load bin and add the state's bin range and threshold."""
    loads = tract_access.withColumn("load", round_half_up("care_load", precision=24))
    state_stats = loads.groupBy("state_key").agg(
        F.expr("bigint(floor(min(load))) AS first_bin"),
        F.expr("bigint(floor(max(load))) AS last_bin"),
        F.expr(
            "try_cast(min(IF(high_load, load, NULL)) AS DECIMAL(12, 1)) AS threshold"
        ),
    )
    binned = loads.withColumns(
        {"area_key": explode_areas(), "bin_start": F.expr("bigint(floor(load))")}
    )
    counts = binned.groupBy("state_key", "area_key", "bin_start").agg(
        F.expr("count_if(high_load) AS high_load_tracts"),
        F.expr("count_if(NOT high_load) AS other_tracts"),
    )
    return counts.join(state_stats, "state_key")


def build_sparse_histogram(tract_access: DataFrame) -> DataFrame:
    """Collect each area's non-empty bins into a ``histogram`` array, along with its state's first and last bin."""
    histogram_agg = F.expr(
        "array_sort(collect_list(struct(bin_start, high_load_tracts, other_tracts))) AS histogram"
    )
    return (
        _bin_care_loads(tract_access)
        .groupBy("area_key", "threshold", "first_bin", "last_bin")
        .agg(histogram_agg)
    )


def build_care_load_histogram(tract_access: DataFrame) -> DataFrame:
    """Count tracts per unit-width care load bin. All areas in a state share bins so their charts are comparable."""
    counts = _bin_care_loads(tract_access)
    bins = (
        counts.select("area_key", "first_bin", "last_bin", "threshold")
        .distinct()
        .selectExpr(
            "area_key",
            "explode(sequence(first_bin, last_bin)) AS bin_start",
            "threshold",
        )
    )
    return (
        bins.join(counts.drop("threshold"), ["area_key", "bin_start"], "left")
        .fillna(0, ["high_load_tracts", "other_tracts"])
        .select(
            "area_key", "bin_start", "high_load_tracts", "other_tracts", "threshold"
        )
    )


def rank_unsupported_tracts(tract_access: DataFrame) -> DataFrame:
    """Rank unsupported tracts by number of resident women, nationally and per state, and add a cumulative share."""
    columns = ("tract_key", "municipality_key", "women_15_59", "care_load")
    tracts = tract_access.where("unsupported").select("state_key", *columns)
    running_aggs = {"cumulative_women": RunningAggregate("sum", "women_15_59")}
    running_totals, national_ranks, state_ranks = run_concurrently(
        tract_access.sparkSession,
        lambda: with_running_aggregates(
            tracts, [], [F.desc("women_15_59"), "tract_key"], running_aggs
        ),
        lambda: places(tracts, [], "women_15_59", "national_place"),
        lambda: places(tracts, ["state_key"], "women_15_59", "state_place"),
    )
    return (
        running_totals.join(national_ranks, "women_15_59")
        .join(state_ranks, ["state_key", "women_15_59"])
        .select(*columns, "national_place", "state_place", *running_aggs)
        .withColumn(
            "cumulative_pct",
            F.expr("100D * cumulative_women")
            / tracts.agg(F.sum("women_15_59")).scalar(),
        )
    )
