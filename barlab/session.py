"""Spark session setup for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barlab.runtime import is_local

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# The streaming jobs never evict state, so store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A symbol polled all day causes join skew; splitting its partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a small load that caches its rows writes a file for every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column slows the planning of wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_SETTINGS,
}


def get_session(
    app_name: str = "barlab", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings; cluster sizing is left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        _SHUFFLE_PARTITIONS
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
