"""Municipality reports: prioritised findings and nested profile documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions.rounding import round_off_noise
from areastat.functions.territory import KEY_LENGTHS, infer_geo_level, extract_state_key
from areastat.operators.reshape import to_long
from areastat.reports.municipalities import EXTREME_PLACES

# With fewer tracts than this, deciles are not a meaningful measure of inequality.
MIN_TRACTS_FOR_SPREAD = 10
# Rank cutoff for highlighting the unsupported tracts finding.
TOP_RANKS = 3


def _filter_municipalities(areas_df: DataFrame) -> DataFrame:
    municipalities_df = areas_df.where(
        f"length(area_key) = {KEY_LENGTHS['municipality']}"
    )
    return municipalities_df.withColumnRenamed("area_key", "municipality_key")


def findings(ranks_df: DataFrame, spread_df: DataFrame) -> DataFrame:
    """Return each municipality's findings, prioritising those where it stands out within its state."""
    spread_window = Window.partitionBy(extract_state_key("municipality_key")).orderBy(
        F.expr(f"bround({round_off_noise('spread_ratio')}, 2)").desc()
    )
    inequality_df = (
        _filter_municipalities(spread_df)
        .where("spread_ratio IS NOT NULL")
        .select(
            "municipality_key",
            "tracts",
            "spread_ratio",
            F.rank().over(spread_window).alias("spread_place"),
        )
        .where(f"tracts >= {MIN_TRACTS_FOR_SPREAD}")
    )
    state_window = Window.partitionBy(extract_state_key("municipality_key"))
    indicators_df = (
        ranks_df.groupBy("municipality_key")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(indicator, struct(value, place, extreme)))) AS at"
            )
        )
        .withColumn(
            "state_women", F.expr("sum(at.women_15_59.value)").over(state_window)
        )
        .join(inequality_df, "municipality_key", "left")
    )
    is_top_ranked = (
        f"least(at.unsupported_tracts.place, at.pct_unsupported.place) <= {TOP_RANKS}"
    )
    value_and_highlight = {
        "load": ("at.care_load.value", "at.care_load.extreme"),
        "unsupported": (
            "at.unsupported_tracts.value",
            f"at.unsupported_tracts.value > 0 AND {is_top_ranked}",
        ),
        "inequality": ("spread_ratio", f"spread_place <= {EXTREME_PLACES}"),
        "childcare": (
            "at.children_per_childcare.value",
            "at.children_per_childcare.extreme",
        ),
        "elders": ("at.elders_per_facility.value", "at.elders_per_facility.extreme"),
        "households": (
            "at.pct_female_headed.value",
            "at.pct_female_headed.extreme OR at.pct_women_inactive.extreme",
        ),
        "population": ("try_divide(100D * at.women_15_59.value, state_women)", "false"),
    }
    row_exprs = {
        finding: (*rule, str(order))
        for order, (finding, rule) in enumerate(value_and_highlight.items())
    }
    order_window = Window.partitionBy("municipality_key").orderBy(
        F.desc("highlighted"), "base_order"
    )
    return (
        to_long(
            indicators_df,
            ["municipality_key"],
            ("finding", "value", "highlighted", "base_order"),
            row_exprs,
        )
        .where("finding != 'inequality' OR value IS NOT NULL")
        .withColumn("list_order", F.row_number().over(order_window))
        .drop("base_order")
    )


def _collect_ordered_list(
    df: DataFrame, key: str, order_by: str, fields: Sequence[str], alias: str
) -> DataFrame:
    """Collect each key's rows into a sorted array of structs, or of scalars if there is only one field."""
    item = fields[0] if len(fields) == 1 else f"struct({', '.join(fields)})"
    return df.groupBy(key).agg(
        F.expr(
            f"array_sort(collect_list(struct({order_by}, {item} AS item))).item AS {alias}"
        )
    )


def build_municipality_documents(
    municipalities_df: DataFrame,
    state_loads_df: DataFrame,
    ranks_df: DataFrame,
    spread_df: DataFrame,
    funnel_df: DataFrame,
    facility_mix_df: DataFrame,
) -> DataFrame:
    """Build one nested document per municipality. Every array has a fixed maximum length."""
    key = "municipality_key"
    section_dfs = [
        _filter_municipalities(spread_df).selectExpr(key, "p50 AS median_tract_load"),
        _collect_ordered_list(
            ranks_df, key, "indicator", ("indicator", "place", "out_of"), "places"
        ),
        _collect_ordered_list(
            _filter_municipalities(funnel_df),
            key,
            "stage_order",
            ("stage", "tracts", "women"),
            "funnel",
        ),
        _collect_ordered_list(
            facility_mix_df,
            key,
            "list_order",
            ("facility_type", "public_count", "private_count"),
            "facilities",
        ),
        _collect_ordered_list(
            findings(ranks_df, spread_df), key, "list_order", ("finding",), "findings"
        ),
    ]
    documents_df = municipalities_df.select(key, "state_key", "name", "care_load").join(
        state_loads_df.selectExpr("state_key", "care_load AS state_care_load"),
        "state_key",
        "left",
    )
    for section_df in section_dfs:
        documents_df = documents_df.join(section_df, key, "left")
    return documents_df.selectExpr(
        key,
        "name",
        "care_load",
        "state_care_load",
        "median_tract_load",
        "places",
        "funnel",
        "coalesce(facilities, array()) AS facilities",
        "findings",
    )


def build_territory_documents(
    spread_df: DataFrame, funnel_df: DataFrame, histogram_df: DataFrame
) -> DataFrame:
    """Build one nested document per state and municipality with its tract deciles, funnel and sparse load histogram."""
    stages_df = _collect_ordered_list(
        funnel_df, "area_key", "stage_order", ("stage", "tracts", "women"), "funnel"
    )
    return (
        spread_df.join(stages_df, "area_key")
        .join(histogram_df, "area_key")
        .select(
            "area_key",
            infer_geo_level("area_key").alias("geo_level"),
            *spread_df.columns[1:],
            "threshold",
            "funnel",
            "first_bin",
            "last_bin",
            "histogram",
            F.expr("true AS exploratory"),
        )
    )
