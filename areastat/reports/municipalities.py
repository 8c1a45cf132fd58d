"""Rankings and comparisons of municipalities within each state.

A municipality code has three digits, so a state has at most 1,000 municipalities. This bounds every window
partition and collected array in this module, regardless of the number of underlying tracts and facilities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.directory.listings import IS_CHILDCARE
from areastat.functions.rounding import round_half_even
from areastat.functions.text import strip_accents
from areastat.operators.reshape import to_long

INDICATORS = (
    "care_load",
    "unsupported_women",
    "unsupported_tracts",
    "pct_unsupported",
    "children_per_childcare",
    "elders_per_facility",
    "pct_public_childcare",
    "pct_female_headed",
    "pct_women_inactive",
    "pct_60_plus",
    "women_15_59",
)

# Number of ranks at the top and at the bottom that are flagged as extreme.
EXTREME_PLACES = 2


def compute_base_indicators(
    supply_demand_df: DataFrame, municipality_loads_df: DataFrame
) -> DataFrame:
    """Return facility pressure and care load per census municipality, rounded half to even as displayed."""
    rate_cols = ("pct_60_plus", "care_load", "pct_female_headed", "pct_women_inactive")
    rounded_cols = {
        **{name: round_half_even(name) for name in rate_cols},
        "children_per_childcare": round_half_even(
            "children_per_childcare", precision=10, places=0
        ),
        "elders_per_facility": round_half_even(
            "elders_per_facility", precision=10, places=0
        ),
        "pct_public_childcare": round_half_even("pct_public_childcare", places=0),
    }
    rank_window = Window.partitionBy("state_key").orderBy(
        F.desc_nulls_last("care_load")
    )
    return (
        supply_demand_df.join(municipality_loads_df.drop("name"), "municipality_key")
        .withColumns(rounded_cols)
        .withColumn(
            "load_rank", F.when(F.isnotnull("care_load"), F.rank().over(rank_window))
        )
    )


def build_summary(indicators_df: DataFrame, access_df: DataFrame) -> DataFrame:
    """Build the published summary by joining ``compute_base_indicators`` output to aggregates of analysed tracts."""
    tract_stats_df = access_df.groupBy("municipality_key").agg(
        F.expr("count(*) AS tracts"),
        F.expr("count_if(high_load) AS high_load_tracts"),
        F.expr("count_if(unsupported) AS unsupported_tracts"),
        F.expr("sum(IF(unsupported, women_15_59, 0)) AS unsupported_women"),
        round_half_even(
            "try_divide(100D * count_if(unsupported), count_if(high_load))"
        ).alias("pct_unsupported"),
    )
    demographic_cols = ("state_key", "name", "population", "women_15_59", "pct_60_plus")
    load_cols = ("care_load", "load_rank", "pct_female_headed", "pct_women_inactive")
    supply_cols = (
        "childcare",
        "elder_care",
        "children_per_childcare",
        "elders_per_facility",
        "pct_public_childcare",
    )
    return indicators_df.join(tract_stats_df, "municipality_key").select(
        "municipality_key",
        *demographic_cols,
        *load_cols,
        *tract_stats_df.columns[1:],
        *supply_cols,
    )


def _unpivot_indicators(municipalities_df: DataFrame) -> DataFrame:
    value_exprs = {name: [f"double({name})"] for name in INDICATORS}
    return to_long(
        municipalities_df,
        ["municipality_key", "state_key", "name"],
        ("indicator", "value"),
        value_exprs,
    )


def rank_within_state(municipalities_df: DataFrame) -> DataFrame:
    """Rank municipalities within their state on every indicator, including ties and the state median."""
    indicator_window = Window.partitionBy("state_key", "indicator")
    rank_window = indicator_window.orderBy(F.desc_nulls_last("value"))
    tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked_df = _unpivot_indicators(municipalities_df).withColumns(
        {
            "place": F.when(F.isnotnull("value"), F.rank().over(rank_window)),
            "out_of": F.count("value").over(indicator_window).cast("int"),
            "state_median": F.median("value").over(indicator_window),
            "tied": F.expr(
                "collect_list(IF(value IS NULL, NULL, struct(name, municipality_key AS key)))"
            ).over(tie_window),
        }
    )
    return ranked_df.selectExpr(
        "municipality_key",
        "indicator",
        "value",
        "place",
        "out_of",
        "array_sort(filter(tied, peer -> peer.key != municipality_key).name) AS tied_with",
        f"coalesce(place <= {EXTREME_PLACES} OR place > out_of - {EXTREME_PLACES}, false) AS extreme",
        "state_median",
    )


def state_context(
    municipalities_df: DataFrame, state_loads_df: DataFrame, facilities_df: DataFrame
) -> DataFrame:
    """Compute state-level benchmarks and identify each state's municipality with the most unsupported women."""
    sum_cols = ("women_15_59", "unsupported_women", "unsupported_tracts")
    medians = {
        "median_load": "care_load",
        "median_children_per_childcare": "children_per_childcare",
        "median_elders_per_facility": "elders_per_facility",
    }
    states_df = municipalities_df.groupBy("state_key").agg(
        F.expr("count(*) AS municipalities"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols),
        *(F.expr(f"median({column}) AS {name}") for name, column in medians.items()),
        F.expr(f"{_key_with_lowest('-unsupported_women')} AS focus_municipality"),
    )
    public_share = F.expr(
        "100D * count_if(sector = 'public') / count(*) AS pct_public_childcare"
    )
    return (
        states_df.join(
            state_loads_df.select("state_key", "care_load"), "state_key", "left"
        )
        .join(
            facilities_df.where(IS_CHILDCARE).groupBy("state_key").agg(public_share),
            "state_key",
            "left",
        )
        .select(
            "state_key",
            "municipalities",
            *sum_cols,
            "care_load",
            "pct_public_childcare",
            *medians,
            "focus_municipality",
        )
    )


def _key_with_lowest(expr: str) -> str:
    """Return a SQL aggregate for the municipality key with the lowest non-null value. Ties go to the lowest key."""
    return f"min(IF({expr} IS NULL, NULL, struct({expr}, municipality_key))).municipality_key"


def compare_within_state(municipalities_df: DataFrame) -> DataFrame:
    """Summarise the concentration of unsupported tracts and the range of facility pressure in each state."""
    affected_struct = "IF(unsupported_tracts > 0, struct(-unsupported_tracts, municipality_key, unsupported_tracts), NULL)"
    is_comparable = "count(children_per_childcare) >= 2"
    states_df = municipalities_df.groupBy("state_key").agg(
        F.expr(f"slice(array_sort(collect_list({affected_struct})), 1, 3) AS leaders"),
        F.expr("sum(unsupported_tracts) AS unsupported"),
        F.expr("count_if(unsupported_tracts > 0) AS affected"),
        F.expr("count_if(unsupported_tracts = 0 AND high_load_tracts > 0) AS covered"),
        F.expr("count_if(high_load_tracts = 0) AS no_high_load"),
        F.expr(
            f"IF({is_comparable}, {_key_with_lowest('children_per_childcare')}, NULL) AS least_pressed"
        ),
        F.expr(
            f"IF({is_comparable}, {_key_with_lowest('-children_per_childcare')}, NULL) AS most_pressed"
        ),
        F.expr(
            f"IF({is_comparable}, double(max(children_per_childcare)), NULL) AS highest"
        ),
        F.expr("double(min(children_per_childcare)) AS lowest"),
        F.expr(f"{_key_with_lowest('-elders_per_facility')} AS most_elder_pressed"),
    )
    return states_df.selectExpr(
        "state_key",
        "leaders.municipality_key AS top_three",
        "try_divide(100D * get(leaders, 0).unsupported_tracts, unsupported) AS pct_top_one",
        "try_divide(100D * aggregate(leaders.unsupported_tracts, 0L, (a, b) -> a + b), unsupported) AS pct_top_three",
        "affected",
        "covered",
        "no_high_load",
        "least_pressed",
        "most_pressed",
        "try_divide(highest, lowest) AS pressure_ratio",
        "most_elder_pressed",
    )


def double_pressure(municipalities_df: DataFrame) -> DataFrame:
    """Flag and rank the municipalities above their state median in both care load and childcare pressure."""
    state_window = Window.partitionBy("state_key")
    order_window = state_window.orderBy(
        F.desc("double_pressure"), F.desc("care_load"), "municipality_key"
    )
    medians = {
        "median_load": F.median("care_load").over(state_window),
        "median_pressure": F.median("children_per_childcare").over(state_window),
    }
    double_casts = {
        name: F.expr(f"double({name})")
        for name in ("care_load", "children_per_childcare")
    }
    exceeds_both_medians = "coalesce(care_load > median_load AND children_per_childcare > median_pressure, false)"
    return (
        municipalities_df.withColumns(double_casts)
        .withColumns(medians)
        .withColumn("double_pressure", F.expr(exceeds_both_medians))
        .withColumn(
            "list_order",
            F.when(F.col("double_pressure"), F.row_number().over(order_window)),
        )
        .select(
            "municipality_key",
            "care_load",
            "children_per_childcare",
            *medians,
            "double_pressure",
            "list_order",
        )
    )


def indicator_rankings(
    municipalities_df: DataFrame, context_df: DataFrame
) -> DataFrame:
    """Rank each state's municipalities for charting on every indicator, and add a reference line.

    The reference line is the state-level value if available, otherwise the median across municipalities.
    Nulls sort last, and ties are broken by name, ignoring accents.
    """
    window = Window.partitionBy("state_key", "indicator")
    order_window = window.orderBy(
        F.desc_nulls_last("value"),
        strip_accents("name").asc_nulls_last(),
        "municipality_key",
    )
    state_values_df = context_df.selectExpr(
        "state_key",
        "map('care_load', care_load, 'pct_public_childcare', pct_public_childcare) AS own",
    )
    return (
        _unpivot_indicators(municipalities_df)
        .withColumns(
            {
                "list_order": F.row_number().over(order_window),
                "median": F.median("value").over(window),
            }
        )
        .join(state_values_df, "state_key", "left")
        .selectExpr(
            "state_key",
            "indicator",
            "list_order",
            "municipality_key",
            "name",
            "value",
            "coalesce(try_element_at(own, indicator), median) AS line_value",
            "IF(try_element_at(own, indicator) IS NULL, 'median', 'state') AS line_kind",
        )
    )
