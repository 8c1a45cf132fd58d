"""Tract centroids, derived from establishment coordinates because the census has no geometry.

Medians are used because a few establishments always have swapped, zero or outlier coordinates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.operators.quantiles import Quantile, exact_quantiles

# The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_COORDINATE_COLUMNS = ("lat", "lon")
_POINT_COUNT_EXPR = "count(lat) AS points"


def _select_coordinates(edition_listings: DataFrame) -> DataFrame:
    """Select coordinates, keeping nulls: aggregates skip them, and a filter would parse every coordinate twice."""
    return edition_listings.where("tract_key IS NOT NULL").select(
        "id", "tract_key", *_COORDINATE_COLUMNS
    )


def compute_median_centroids(edition_listings: DataFrame) -> DataFrame:
    """Return the number of geolocated establishments and their exact median latitude and longitude per tract."""
    medians = {column: Quantile(column) for column in _COORDINATE_COLUMNS}
    centroids = exact_quantiles(
        _select_coordinates(edition_listings),
        ["tract_key"],
        medians,
        F.expr(_POINT_COUNT_EXPR),
        distinct_rows=True,
    )
    return centroids.where("points > 0")


def estimate_median_centroids(edition_listings: DataFrame) -> DataFrame:
    """Approximate ``compute_median_centroids`` in a single pass using mergeable sketches."""
    medians = (
        f"approx_percentile({column}, 0.5D, {SKETCH_ACCURACY}) AS {column}"
        for column in _COORDINATE_COLUMNS
    )
    centroids = (
        _select_coordinates(edition_listings)
        .distinct()
        .groupBy("tract_key")
        .agg(F.expr(_POINT_COUNT_EXPR), *map(F.expr, medians))
    )
    return centroids.where("points > 0")


def located_tracts(edition_listings: DataFrame) -> DataFrame:
    """Return the keys of tracts that have a centroid, without the cost of computing it."""
    return (
        _select_coordinates(edition_listings)
        .groupBy("tract_key")
        .agg(F.expr(_POINT_COUNT_EXPR))
        .where("points > 0")
        .drop("points")
    )
