"""Deduplicate and aggregate the care facilities of a single edition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.directory.listings import filter_care_listings
from areastat.functions.expressions import literal
from areastat.functions.territory import NATIONAL
from areastat.operators.joins import flag_key_exists

# Staff band labels as they appear in the directory, in ascending order of size.
STAFF_BANDS = {
    "staff_0_5": "0 a 5 personas",
    "staff_6_10": "6 a 10 personas",
    "staff_11_30": "11 a 30 personas",
    "staff_31_50": "31 a 50 personas",
    "staff_51_100": "51 a 100 personas",
    "staff_101_250": "101 a 250 personas",
    "staff_251_up": "251 y más personas",
}

_PRIVATE_COUNT_EXPR = "count_if(sector = 'private') AS private_count"
_PUBLIC_COUNT_EXPR = "count_if(sector = 'public') AS public_count"
_TOTAL_COUNT_EXPR = "count(*) AS total_count"


def deduplicate_facilities(edition_listings: DataFrame) -> DataFrame:
    """Return one row per care facility. Within an edition, rows with the same id are duplicates."""
    return filter_care_listings(edition_listings).dropDuplicates(["id"])


def flag_known_tracts(facilities: DataFrame, tracts: DataFrame) -> DataFrame:
    """Return the curated facility table, with ``tract_known`` indicating whether the tract exists in the census."""
    return flag_key_exists(facilities, tracts, "tract_key", "tract_known").select(
        "id",
        "name",
        "facility_type",
        "sector",
        "staff_band",
        "state_key",
        "municipality_key",
        "tract_key",
        "tract_known",
        "is_support",
        "lat",
        "lon",
        "listed_on",
    )


def build_crosstab(facilities: DataFrame) -> DataFrame:
    """Count facilities by state, type and sector, including all-type and national totals."""
    counts = facilities.cube("state_key", "facility_type").agg(
        F.expr(_PRIVATE_COUNT_EXPR),
        F.expr(_PUBLIC_COUNT_EXPR),
        F.expr(_TOTAL_COUNT_EXPR),
    )
    return counts.fillna({"state_key": NATIONAL, "facility_type": "total"})


def compute_size_profile(facilities: DataFrame) -> DataFrame:
    """Count facilities per staff band and compute the share with up to ten staff among those with a known band."""
    band_count_exprs = [
        f"count_if(staff_band = {literal(band)}) AS {column}"
        for column, band in STAFF_BANDS.items()
    ]
    pct_small_expr = f"try_divide(100D * (staff_0_5 + staff_6_10), {' + '.join(STAFF_BANDS)}) AS pct_small"
    return (
        facilities.groupBy("state_key", "facility_type")
        .agg(*map(F.expr, band_count_exprs))
        .selectExpr("*", pct_small_expr)
    )


def compute_municipality_mix(facilities: DataFrame) -> DataFrame:
    """Count facilities by municipality, type and sector, ranking support types first and then by descending count."""
    rank_window = Window.partitionBy("municipality_key").orderBy(
        F.desc("is_support"), F.desc("total_count"), "facility_type"
    )
    return (
        facilities.groupBy("municipality_key", "facility_type")
        .agg(
            F.expr(_PUBLIC_COUNT_EXPR),
            F.expr(_PRIVATE_COUNT_EXPR),
            F.expr(_TOTAL_COUNT_EXPR),
            F.expr("max(is_support) AS is_support"),
        )
        .withColumn("list_order", F.row_number().over(rank_window))
    )
