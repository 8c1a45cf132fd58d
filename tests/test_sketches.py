"""Test that approximate query results stay within their stated error bounds."""

import math

from areastat.plans.statements import load_statements
from tests.support.compare import run_statement


def compute_exact_result(name, data_dir):
    return run_statement(load_statements()[name], data_dir).to_pandas()


def is_within_one_percentile(values, quantile, estimate):
    sorted_values = sorted(values)
    min_rank = max(math.floor((quantile - 0.01) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.01) * len(sorted_values)) + 1, len(sorted_values)
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_centroids_are_within_one_percentile_of_medians(results, data_dir):
    (centroids,) = results.frames(data_dir, "tract_centroids_approx")
    tracts = (
        compute_exact_result("latest_establishments", data_dir)
        .dropna(subset=["tract_key", "lat"])
        .groupby("tract_key")
    )
    assert centroids.set_index("tract_key").points.to_dict() == tracts.size().to_dict()
    for centroid in centroids.itertuples():
        points = tracts.get_group(centroid.tract_key)
        assert is_within_one_percentile(
            points.lat, 0.5, centroid.lat
        ) and is_within_one_percentile(points.lon, 0.5, centroid.lon)


def test_approx_load_percentiles_are_within_one_percentile_of_exact(results, data_dir):
    (percentiles,) = results.frames(data_dir, "load_percentiles_approx")
    tracts = compute_exact_result("area_care_load", data_dir).query(
        "geo_level == 'tract' and women_15_59 >= 100 and care_load.notna()"
    )
    assert len(percentiles) == 4 * (tracts.area_key.str[:2].nunique() + 1)
    for row in percentiles.itertuples():
        care_loads = tracts.care_load[
            tracts.area_key.str.startswith("" if row.scope == "national" else row.scope)
        ]
        assert row.tracts == len(care_loads) and is_within_one_percentile(
            care_loads, row.percentile_rank / 100, row.care_load
        )


def test_approx_distinct_counts_are_within_five_percent(results, data_dir):
    (estimates,) = results.frames(data_dir, "directory_distincts_approx")
    directory = compute_exact_result("directory_rows", data_dir)
    assert set(estimates.scope) == {*directory.state_key, "national"}
    for row in estimates.itertuples():
        scope_rows = (
            directory
            if row.scope == "national"
            else directory[directory.state_key == row.scope]
        )
        assert row.row_count == len(scope_rows)
        for estimate, exact in (
            (row.distinct_ids, scope_rows.id.nunique()),
            (row.distinct_tracts, scope_rows.tract_key.nunique()),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
