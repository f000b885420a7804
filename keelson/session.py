"""A Spark session configured the way the platform's jobs expect.

Jobs never set session options themselves (the cluster owns its session); this helper
is for scheduled entry points and local runs. Settings that matter at scale:

* adaptive execution: coalesces small shuffle partitions, switches joins to broadcast
  when a side turns out small at run time and splits skewed join partitions;
* shuffle partitions sized for the largest stage (about 128-256 MB each); adaptive
  execution then merges the small ones;
* ``spark.checkpoint.dir`` on shared storage: checkpoints, state versions and published
  tables go there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    "spark.sql.files.maxPartitionBytes": str(128 << 20),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.ui.enabled": "false",
}


def platform_session(app_name: str = "keelson", master: str | None = None, shared_dir: str | None = None,
                     shuffle_partitions: int | None = None, **overrides: str) -> SparkSession:
    """Build (or get) a session with the platform's settings; ``overrides`` win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if shared_dir:
        conf["spark.checkpoint.dir"] = shared_dir
    conf.update({k.replace("__", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
