"""SparkSession creation and tuning configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that only take effect when a session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A training run generates more than the default 100 classes, and streams can reuse them too.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

TUNING_CONFIG = {
    # The JVM does not JIT-compile methods over 8000 bytes. A wide projection fused into one such
    # method runs four times slower than the same code split into smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most jobs start with the same stages. Omitting the stage ID lets them share a compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # High-cardinality grouping keys immediately overflow the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Logs compress about 10x, so even a few megabytes are worth partitioning across all cores.
    # Neither minimum matters once the input is large enough to use every core.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Cached aggregates are often tiny, so let AQE coalesce a cluster's thousands of partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming state has one row per user, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_CONFIG`` for keys not already set on the session. Results are unaffected."""
    defaults = dict(TUNING_CONFIG)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("playstrata").config(
        map=STARTUP_CONFIG | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_tuning(builder.getOrCreate())
