"""Session settings and the shared checkpoint folder.

The library never creates its own session for a job: callers pass one in.
``build_session`` is a convenience for command-line use and tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime join strategy,
# skew splitting, partition coalescing), UTC session time and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelmetrics",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write there, so it must be a
    folder every executor can reach (HDFS, object storage, a shared mount).
    Only a local-mode session, whose tasks all run on one machine, gets a
    private folder when none is configured.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that all executors can reach")
        # In local mode every task runs on this machine, so a private folder is shared by all of them.
        configured = tempfile.mkdtemp(prefix="reelmetrics-checkpoints-")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir() or configured
    return configured.rstrip("/")
