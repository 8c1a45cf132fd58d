"""Join helpers that decide whether to broadcast from known row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Roughly 100 MB for narrow rows.
BROADCAST_ROWS = 1_000_000
SALT_BUCKETS = 256


def hint_join_by_size(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``lookup`` is small enough, and a sort-merge join otherwise.

    Use this when a join side comes from a generator such as ``explode``. Spark estimates its size from
    the generator's input, so it may broadcast far more data than expected.
    """
    return F.broadcast(lookup) if max_rows <= BROADCAST_ROWS else lookup.hint("merge")


def skew_safe_join(
    frame: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    how: str,
    num_salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Join to a narrow, smaller table of ``lookup_count`` rows without shuffling a hot key into one partition.

    ``how`` must be inner or any left join type. A small lookup is broadcast. A larger one is
    replicated once per salt, and each partition of ``frame`` joins to one replica.
    """
    if lookup_count <= BROADCAST_ROWS:
        return frame.join(F.broadcast(lookup), list(keys), how)
    salted = frame.withColumn("_salt", F.expr(f"spark_partition_id() % {num_salts}"))
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def flag_key_exists(
    frame: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null flag for whether the row's key exists in ``lookup``, whose keys must be unique."""
    lookup_keys = lookup.selectExpr(key, f"true AS {flag_col}")
    return frame.join(lookup_keys, key, "left").withColumn(
        flag_col, F.expr(f"{flag_col} IS NOT NULL")
    )
