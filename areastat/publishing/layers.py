"""Build and publish the map layers: facility points and tract indicators."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.concurrency import run_concurrently
from areastat.functions.expressions import literals
from areastat.functions.territory import explode_areas, extract_state_key
from areastat.operators.ordered import with_row_number
from areastat.operators.reshape import repartition_by_range, to_long
from areastat.publishing.catalog import (
    FACILITY_MAP_LAYER,
    TRACT_LAYER,
    TRACT_SUPPORT_ACCESS,
)
from areastat.publishing.store import as_indicator, with_context
from areastat.sources.documents import store_documents, write_documents
from areastat.sources.files import replace_parquet
from areastat.sources.typed import conform_to_schema
from areastat.workspace import materialize

log = logging.getLogger(__name__)

LAYER_FILTERS = {"all": "true", "unsupported": "unsupported"}
FACILITY_FILTERS = {"all": "true", "support": "is_support"}

_REQUIRED_MAP_COLUMNS = ("tract_key", "lat", "lon")
_POINT_COLUMNS = (
    "id",
    "name",
    "facility_type",
    "sector",
    "staff_band",
    "tract_key",
    "is_support",
    "lat",
    "lon",
)


class PublishedFacilities(NamedTuple):
    """The stored points, the rejected facilities with a ``reason``, and the number of tract keys set to null."""

    points: DataFrame
    rejects: DataFrame
    hidden_tract_keys: int


def build_facility_points(care_facilities: DataFrame) -> DataFrame:
    """Return the mappable facilities. Tract keys missing from the census are set to null to avoid broken map links."""
    mappable_df = care_facilities.dropna(subset=list(_REQUIRED_MAP_COLUMNS))
    return mappable_df.withColumn(
        "tract_key", F.expr("IF(tract_known, tract_key, NULL)")
    )


def publish_facilities(care_facilities: DataFrame, folder: str) -> PublishedFacilities:
    """Overwrite the map points table and its rejects table, which holds facilities missing a required map value."""
    facilities = materialize(care_facilities)
    reason_exprs = ", ".join(
        f"IF({name} IS NULL, 'missing_{name}', NULL)" for name in _REQUIRED_MAP_COLUMNS
    )
    rejects = facilities.selectExpr(
        "*", f"concat_ws(',', {reason_exprs}) AS reason"
    ).where("reason != ''")
    validated = as_indicator(build_facility_points(facilities), FACILITY_MAP_LAYER)
    points, _, null_key_count = run_concurrently(
        facilities.sparkSession,
        lambda: validated.write_parquet(folder),
        lambda: replace_parquet(rejects, f"{folder}/{FACILITY_MAP_LAYER.name}_rejects"),
        validated.frame.where("tract_key IS NULL").count,
    )
    log.info(
        "Published %d facilities and hid %d tract keys that the census lacks.",
        validated.rows,
        null_key_count,
    )
    return PublishedFacilities(points, rejects, null_key_count)


def load_tract_layer(text_export: DataFrame, folder: str) -> DataFrame:
    """Overwrite the typed tract table from its text export and return the stored rows. Invalid values become null."""
    typed_df = conform_to_schema(
        text_export.withColumn("location_approximate", F.lit(True)), TRACT_LAYER.columns
    )
    return as_indicator(typed_df, TRACT_LAYER).write_parquet(folder)


def publish_tract_extracts(
    tract_access: DataFrame, municipalities: DataFrame, folder: str
) -> DataFrame:
    """Write JSON extracts of all tracts and of unsupported tracts per municipality, and return the stored index.

    Output is partitioned as ``tract_extracts/municipality_key=<key>/layer_filter=<filter>``. Geographic level
    and source are stored only in the index, which also lists empty extracts.
    """
    keys = ["municipality_key", "layer_filter"]
    filters = {name: [condition] for name, condition in LAYER_FILTERS.items()}
    long_df = to_long(
        with_context(tract_access, TRACT_SUPPORT_ACCESS),
        ["*"],
        ("layer_filter", "selected"),
        filters,
    )
    selected_df = long_df.where("selected").drop("selected")
    array_aggs = {
        "tract_keys": "collect_list(tract_key)",
        "sources": "collect_set(source)",
        "geo_levels": "collect_set(geo_level)",
    }
    extract_metadata = selected_df.groupBy(*keys).agg(
        F.expr("count(*) AS tracts"),
        *(F.expr(f"sort_array({expr}) AS {name}") for name, expr in array_aggs.items()),
    )
    index = (
        municipalities.selectExpr(
            "municipality_key",
            f"explode(array({literals(LAYER_FILTERS)})) AS layer_filter",
        )
        .join(extract_metadata, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(tracts, 0) AS tracts",
            *(f"coalesce({name}, array()) AS {name}" for name in array_aggs),
            "true AS exploratory",
        )
    )
    documents = repartition_by_range(
        selected_df.drop("geo_level", "source"), *keys, "tract_key"
    )
    write_documents(documents, f"{folder}/tract_extracts", folders_by=keys)
    return store_documents(index, f"{folder}/tract_extracts_index")


def publish_facility_extracts(
    points: DataFrame, census_areas: DataFrame, folder: str
) -> DataFrame:
    """Write JSON extracts of all points and of support points per state and municipality, and return the stored rows.

    Output is partitioned as ``facility_extracts/area_key=<key>/layer_filter=<filter>``, with rows numbered in id order.
    Large extracts are numbered and written by multiple tasks. Geographic level and source are stored once per extract,
    in a separate index. An empty extract is returned as one placeholder row with ``list_order`` 0.
    """
    keys = ["area_key", "layer_filter"]
    area_points = points.withColumn(
        "state_key", extract_state_key("municipality_key")
    ).withColumn("area_key", explode_areas())
    filters = {name: [condition] for name, condition in FACILITY_FILTERS.items()}
    selected_df = to_long(
        area_points, ["*"], ("layer_filter", "selected"), filters
    ).where("selected")
    areas = (
        census_areas.where("geo_level != 'tract'")
        .select("area_key")
        .union(area_points.select("area_key"))
    )
    extract_metadata = (
        areas.selectExpr(
            "area_key", f"explode(array({literals(FACILITY_FILTERS)})) AS layer_filter"
        )
        .unionByName(selected_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("count(id) AS facilities"),
            *(
                F.expr(f"sort_array(collect_set({name})) AS {name}s")
                for name in ("source", "geo_level")
            ),
        )
    )
    numbered_df = with_row_number(
        selected_df.select(*keys, *_POINT_COLUMNS), keys, ["id"], "list_order"
    )
    documents, index = run_concurrently(
        points.sparkSession,
        lambda: store_documents(
            repartition_by_range(numbered_df, *keys, "list_order"),
            f"{folder}/facility_extracts",
            keys,
        ),
        lambda: store_documents(extract_metadata, f"{folder}/facility_extracts_index"),
    )
    placeholders = index.where("facilities = 0").selectExpr(*keys, "0L AS list_order")
    return documents.unionByName(placeholders, allowMissingColumns=True).select(
        *keys, "list_order", *_POINT_COLUMNS
    )
