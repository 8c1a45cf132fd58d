"""A register of care facilities, built from a stream of directory rows whose editions may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areastat.directory.listings import filter_care_listings, listings
from areastat.sources.versioned import VersionedTable
from areastat.streaming.sink import start_versioned_sink


def get_register_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the register table, with one row per facility."""
    schema = """id string, first_edition string, last_edition string, editions int, name string,
                facility_type string, sector string, municipality_key string"""
    return VersionedTable(spark, path, schema, key=("id",))


def start_register_stream(
    establishments_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each facility's edition range and its attributes from the latest edition.

    The state per facility is its set of editions and its latest attributes, so duplicates have no effect
    and late-arriving rows from older editions cannot overwrite newer data.
    """
    register_df = (
        filter_care_listings(listings(establishments_df))
        .groupBy("id")
        .agg(
            F.expr("collect_set(edition) AS listed"),
            F.expr(
                "max_by(struct(name, facility_type, sector, municipality_key), edition) AS latest"
            ),
        )
        .selectExpr(
            "id",
            "array_min(listed) AS first_edition",
            "array_max(listed) AS last_edition",
            "size(listed) AS editions",
            "latest.*",
        )
    )
    return start_versioned_sink(
        register_df, get_register_table(establishments_df.sparkSession, path), every
    )
