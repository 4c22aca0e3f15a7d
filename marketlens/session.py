"""Building a Spark session with the settings the jobs are designed for.

The jobs run on any session; these settings make them hold up at large
scale: adaptive execution re-plans joins from measured sizes, coalesces small
shuffle partitions and splits skewed ones; file splits and shuffle targets
are sized so partitions fit in executor memory; streaming state lives in
RocksDB rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs; every one is a plain Spark setting.
SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024**2,
                           minimum: int = 8) -> int:
    """Initial shuffle partitions for an input size; adaptive execution coalesces from there."""
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(app: str = "marketlens", *, master: str | None = None,
                  checkpoint_dir: str | None = None, shuffle_partitions: int | None = None,
                  **extra: str) -> SparkSession:
    """A session with ``SCALE_CONF`` applied; ``extra`` settings override it."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONF)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
