"""Supply and demand ratios for formal care, measured as people per facility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.directory.listings import IS_CHILDCARE, IS_ELDER_CARE


def compute_supply_demand_ratios(
    municipalities: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Compute children per childcare centre and elders per facility for each census municipality.

    The join key is ``municipality_key`` because names are not unique across states. Missing facility
    counts default to zero, while suppressed population counts stay null.
    """
    facility_counts = facilities.groupBy("municipality_key").agg(
        F.expr(f"count_if({IS_CHILDCARE}) AS childcare"),
        F.expr(f"count_if({IS_CHILDCARE} AND sector = 'public') AS public_childcare"),
        F.expr(f"count_if({IS_ELDER_CARE}) AS elder_care"),
    )
    return (
        municipalities.join(facility_counts, "municipality_key", "left")
        .fillna(0, ["childcare", "elder_care"])
        .selectExpr(
            "municipality_key",
            "name",
            "population",
            "children_0_5",
            "elders_60",
            "childcare",
            "elder_care",
            "try_divide(children_0_5, childcare) AS children_per_childcare",
            "try_divide(elders_60, elder_care) AS elders_per_facility",
            "try_divide(100D * elders_60, population) AS pct_60_plus",
            "try_divide(100D * public_childcare, childcare) AS pct_public_childcare",
        )
    )
