"""Session settings and the shared working folder.

Outputs that must survive a lost executor (checkpoints, staged extracts,
reports) go under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the pipelines are tuned for: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast of small sides), UTC session time, RocksDB
# streaming state (the status stream keeps one entry per distinct reference),
# removal of a run's checkpoint files once nothing refers to them, and no UI.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlink", **conf) -> SparkSession:
    """A SparkSession with RECOMMENDED_CONF plus ``conf`` (dots written as '__')."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlink-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for outputs of the named job."""
    return "/".join([shared_dir(spark).rstrip("/"), *parts])
