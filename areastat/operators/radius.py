"""Count sites within a great-circle distance of many centres without joining every nearby pair.

Positions are converted to 3D Cartesian coordinates in units of the search radius, so the poles and
the date line need no special handling. Sites are counted per distinct location, and locations are
aggregated into small cubic tiles. Each centre joins only to the tiles in its eight surrounding grid
cells. Tiles fully inside the radius contribute their totals; only boundary tiles need a distance
check per location. A dense market therefore costs each nearby centre a bounded number of tiles,
and locations along the boundary are spread over many join keys.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, sums
from areastat.operators.joins import hint_join_by_size
from areastat.operators.reshape import repartition_by_hash
from areastat.workspace import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_TILE = [f"tile_{axis}" for axis in _AXES]
_CELL = [f"cell_{axis}" for axis in _AXES]
_TILES_PER_RADIUS = 8
# Slightly wider than two radii, so a circle overlaps at most two cells along each axis.
_TILES_PER_CELL = 2 * _TILES_PER_RADIUS + 1
# Tiles within this tolerance count as boundary tiles, so borderline cases use the exact distance.
_BOUNDARY_TOLERANCE = 1e-6


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance between two positions given in degrees."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return f"{literal(2 * EARTH_RADIUS_KM)} * asin(sqrt(least(1D, {lat_term} + {lon_term})))"


class SiteGrid:
    """A spatial index of site counts per location and named condition. ``lat`` and ``lon`` are in degrees."""

    def __init__(
        self, sites: DataFrame, conditions: Mapping[str, str], radius_km: float
    ):
        if not 0.001 <= radius_km <= math.pi * EARTH_RADIUS_KM:
            raise ValueError(
                f"The radius must be between a metre and half the Earth's girth, not {radius_km} km."
            )
        self._radius_km = float(radius_km)
        matches_any = " OR ".join(f"({condition})" for condition in conditions.values())
        self._spots = materialize(
            sites.where(f"({matches_any}) AND lat IS NOT NULL AND lon IS NOT NULL")
            .groupBy("lat", "lon")
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in conditions.items()
                )
            )
            .transform(_with_cartesian_coords, radius_km)
            .withColumns(
                {
                    f"tile_{axis}": F.expr(f"floor({axis} * {_TILES_PER_RADIUS})")
                    for axis in _AXES
                }
            )
        )
        self._spot_count = self._spots.count()

    def with_counts_nearby(
        self, centres: DataFrame, count_cols: Sequence[str]
    ) -> DataFrame:
        """Add the number of sites within the radius (inclusive) for each condition named in ``count_cols``.

        Centres and sites with null coordinates never match. Reads ``centres`` twice.
        """
        positions = _with_cartesian_coords(
            repartition_by_hash(centres.select("lat", "lon"), "lat", "lon").distinct(),
            self._radius_km,
        )
        tile_locations = self._spots.selectExpr(
            *_TILE, f"struct(lat, lon, {', '.join(count_cols)}) AS spot"
        )
        distance = great_circle_km("lat", "lon", "spot.lat", "spot.lon")
        nearby_counts = (
            _join_tiles_in_radius(
                positions,
                hint_join_by_size(
                    _aggregate_tiles(self._spots, count_cols), self._spot_count
                ),
                count_cols,
            )
            # Null the join key of interior tiles so they are not joined to individual locations.
            .withColumn("tile_x", F.expr("IF(crossed, tile_x, NULL)"))
            .join(hint_join_by_size(tile_locations, self._spot_count), _TILE, "left")
            .where(f"NOT crossed OR {distance} <= {literal(self._radius_km)}")
            .groupBy("lat", "lon")
            .agg(
                *(
                    F.expr(f"sum(IF(crossed, spot.{name}, {name})) AS {name}")
                    for name in count_cols
                )
            )
        )
        return (
            centres.join(nearby_counts, ["lat", "lon"], "left")
            .fillna(0, list(count_cols))
            .selectExpr(*centres.columns, *count_cols)
        )


def _with_cartesian_coords(positions: DataFrame, radius_km: float) -> DataFrame:
    """Add x, y and z, scaled so that a great-circle distance of ``radius_km`` has a chord length of 1."""
    scale = literal(1 / (2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))))
    return positions.selectExpr(
        "*",
        f"{scale} * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{scale} * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{scale} * sin(radians(lat)) AS z",
    )


def _aggregate_tiles(locations: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Return each tile's grid cell, site counts and the bounding box of its locations."""
    bounding_box = (
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    )
    cell_cols = {
        f"cell_{axis}": F.expr(f"floor(tile_{axis} / {_TILES_PER_CELL})")
        for axis in _AXES
    }
    return (
        locations.groupBy(*_TILE)
        .agg(*bounding_box, *sums(*count_cols))
        .withColumns(cell_cols)
    )


def _join_tiles_in_radius(
    positions: DataFrame, tiles: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Join each position to the tiles that lie inside its radius or intersect the boundary."""
    for axis in _AXES:
        lower_cell = f"floor({axis} * {_TILES_PER_RADIUS} / {_TILES_PER_CELL} - 0.5D)"
        positions = positions.selectExpr(
            "*", f"explode(array({lower_cell}, {lower_cell} + 1)) AS cell_{axis}"
        )
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0D), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    return (
        positions.join(tiles, _CELL)
        .where(f"{min_dist_sq} <= {literal(1 + _BOUNDARY_TOLERANCE)}")
        .selectExpr(
            "lat",
            "lon",
            *_TILE,
            *count_cols,
            f"{max_dist_sq} > {literal(1 - _BOUNDARY_TOLERANCE)} AS crossed",
        )
    )
