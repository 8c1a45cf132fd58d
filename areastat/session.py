"""SparkSession setup with the configuration that the jobs are tuned for.

Results never depend on these settings, so the library also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates several hundred classes. A larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when not already set by the cluster or the caller.
QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most aggregations have many small groups (tracts or households), so delay the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The streams accept arbitrarily late data, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the module defaults."""
    builder = SparkSession.builder.appName("areastat").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    defaults = dict(QUERY_DEFAULTS)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if not sc.getConf().contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark
