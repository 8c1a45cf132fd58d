"""Identify tracts in their state's top quartile of care need that have no nearby facility.

Facilities are matched by coordinates, regardless of administrative boundaries. Tract centroids are
approximate, so the results identify candidates for field visits and are not conclusive for any one tract.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.census.areas import analysed
from areastat.directory.listings import IS_CHILDCARE, IS_ELDER_CARE
from areastat.operators.quantiles import Quantile, exact_quantiles
from areastat.operators.radius import SiteGrid
from areastat.workspace import materialize

WALKING_DISTANCE_KM = 1.0
HIGH_NEED_QUANTILE = 0.75


def support_grid(facilities: DataFrame) -> SiteGrid:
    """Build a spatial index for counting support facilities within walking distance of any point."""
    category_filters = {
        "childcare_1km": IS_CHILDCARE,
        "elder_care_1km": IS_ELDER_CARE,
        "support_1km": "is_support",
    }
    return SiteGrid(facilities, category_filters, WALKING_DISTANCE_KM)


def flag_care_deserts(
    tracts: DataFrame, centroids: DataFrame, grid: SiteGrid
) -> DataFrame:
    """Count childcare and elder care facilities near each geolocated tract and flag high-demand tracts with none."""
    demographics = tracts.select(
        "tract_key", "state_key", "municipality_key", "children_0_5", "elders_60"
    )
    need_flags = {"many_children": "children_0_5", "many_elders": "elders_60"}
    flagged = _compute_need_and_supply(
        demographics, centroids, need_flags, grid, ["childcare_1km", "elder_care_1km"]
    ).selectExpr(
        "*",
        "many_children AND childcare_1km = 0 AS child_desert",
        "many_elders AND elder_care_1km = 0 AS elder_desert",
    )
    return flagged.drop(*need_flags)


def compute_support_access(
    tract_loads: DataFrame, centroids: DataFrame, grid: SiteGrid
) -> DataFrame:
    """Count support facilities near each analysed, geolocated tract and flag high-care-load tracts with none."""
    loads = analysed(tract_loads).select(
        "tract_key",
        "state_key",
        "municipality_key",
        "women_15_59",
        "dependants",
        "care_load",
        "pct_female_headed",
        "pct_women_inactive",
    )
    flagged = _compute_need_and_supply(
        loads,
        centroids,
        {"high_load": "care_load"},
        grid,
        ["childcare_1km", "support_1km"],
    )
    return flagged.selectExpr(
        "*",
        "high_load AND childcare_1km = 0 AS no_childcare",
        "high_load AND support_1km = 0 AS unsupported",
    )


def _compute_need_and_supply(
    tracts: DataFrame,
    centroids: DataFrame,
    need_flags: Mapping[str, str],
    grid: SiteGrid,
    count_cols: Sequence[str],
) -> DataFrame:
    """Join tracts to their centroids, count nearby facilities and add a high-need flag for each measure."""
    geolocated = materialize(
        tracts.join(centroids.select("tract_key", "lat", "lon"), "tract_key")
    )
    quantiles = {
        flag: Quantile(measure, HIGH_NEED_QUANTILE)
        for flag, measure in need_flags.items()
    }
    # Safe to broadcast: there is one row per state, and state keys have only two digits.
    thresholds = F.broadcast(exact_quantiles(geolocated, ["state_key"], quantiles))
    return (
        grid.with_counts_nearby(geolocated, count_cols)
        .join(thresholds, "state_key")
        .selectExpr(
            *geolocated.columns,
            *count_cols,
            *(
                f"coalesce({measure} >= {flag}, false) AS {flag}"
                for flag, measure in need_flags.items()
            ),
        )
    )
