"""Build a SparkSession with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Settings that must be in place before the JVM starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration can override.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With isolation, each streaming query recompiles generated code in its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results in any other session."""
    conf = SparkConf().setAppName("crmflow")
    conf.setAll(list({**_STARTUP_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    active_conf = SparkContext.getOrCreate(conf).getConf()
    sql_settings = {
        name: active_conf.get(name, value) for name, value in _SQL_DEFAULTS.items()
    }
    return SparkSession.builder.config(map=sql_settings).getOrCreate()
