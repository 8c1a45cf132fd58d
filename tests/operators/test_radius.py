import math

import numpy as np
import pytest

from areastat.operators import joins
from areastat.operators.radius import EARTH_RADIUS_KM, SiteGrid
from areastat.operators.reshape import create_small_dataframe
from tests.support.results import get_physical_plan

DEGREES_PER_KM = 180 / (math.pi * EARTH_RADIUS_KM)


def count_within_radius(spark, centres, sites, radius_km):
    site_filters = {"every": "true", "even": "id % 2 = 0"}
    schema = "id int, lat double, lon double"
    grid = SiteGrid(
        create_small_dataframe(
            spark, [(i, *site) for i, site in enumerate(sites)], schema
        ),
        site_filters,
        radius_km,
    )
    counts_df = grid.with_counts_nearby(
        create_small_dataframe(
            spark, [(i, *centre) for i, centre in enumerate(centres)], schema
        ),
        list(site_filters),
    )
    return [(row.every, row.even) for row in sorted(counts_df.collect())]


def count_within_radius_brute_force(centres, sites, radius_km):
    def to_unit_vectors(points):
        lat, lon = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chords = np.linalg.norm(
        to_unit_vectors(centres)[:, None] - to_unit_vectors(sites)[None], axis=2
    )
    within_radius = (
        2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1)) <= radius_km
    )
    return list(
        zip(
            within_radius.sum(axis=1).tolist(),
            within_radius[:, ::2].sum(axis=1).tolist(),
            strict=True,
        )
    )


def generate_positions(rng, count_per_region):
    """Generate positions in a city, a dense cluster within it, near (0, 0), across the date line and at both poles."""
    regions = [
        (19.4, -99.1, 0.03, 0.03),
        (19.4, -99.1, 0.001, 0.001),
        (0, 0, 0.02, 0.02),
        (-17, 180, 0.02, 0.02),
    ]
    regions += [(89.99, 0, 0.01, 180), (-89.99, 0, 0.01, 180)]
    return [
        (
            lat + rng.uniform(-lat_delta, lat_delta),
            (lon + rng.uniform(-lon_delta, lon_delta) + 180) % 360 - 180,
        )
        for lat, lon, lat_delta, lon_delta in regions
        for _ in range(count_per_region)
    ]


@pytest.mark.parametrize(
    ("radius_km", "broadcast_rows"),
    [(0.05, 10_000), (1, 10_000), (1, 0), (9000, 10_000)],
)
def test_counts_match_brute_force(spark, monkeypatch, radius_km, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(5)
    centres = [*generate_positions(rng, 80), (0.0, 0.0), (-0.0, 0.0)]
    sites = generate_positions(rng, 400) + [(0.0, 0.0)] * 900
    assert count_within_radius(
        spark, centres, sites, radius_km
    ) == count_within_radius_brute_force(centres, sites, radius_km)


def test_dense_cluster_within_radius_is_counted_without_pairwise_join(spark):
    """A pairwise join of 100,000 tightly clustered centres and sites would produce ten billion rows."""
    cluster_df = spark.range(100_000).selectExpr(
        "19.4D + id / 1e8 AS lat", "-99.1D + id % 100 / 1e6 AS lon"
    )
    counts_df = SiteGrid(cluster_df, {"sites": "true"}, 1).with_counts_nearby(
        cluster_df, ["sites"]
    )
    assert not any(
        "LeftOuter" in line and "crossed" in line
        for line in get_physical_plan(counts_df).splitlines()
    )
    assert counts_df.select("sites").distinct().collect() == [(100_000,)]


def test_counts_are_exact_near_radius_boundary(spark):
    sites = [
        (19.4 + km * DEGREES_PER_KM, -99.1)
        for km in (1 - 1e-9, 1 + 1e-9, -1 + 1e-9, -1 - 1e-9)
    ]
    assert count_within_radius(spark, [(19.4, -99.1)], sites, 1) == [(2, 2)]


def test_null_coordinates_never_match(spark):
    positions = [(None, None), (19.4, None), (19.4, -99.1)]
    assert count_within_radius(spark, positions, positions, 1) == [
        (0, 0),
        (0, 0),
        (1, 1),
    ]


def test_rejects_out_of_range_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        count_within_radius(spark, [], [], 0)
