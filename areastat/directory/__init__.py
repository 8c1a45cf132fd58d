"""Business directory processing: care facilities, tract centroids and data quality per edition."""
