"""Session helpers: building a session and locating shared work folders.

Checkpoints, saved models and result tables must live in a folder every
executor can reach. On a cluster that folder is named by the
``spark.checkpoint.dir`` setting; the helpers read it from the session and
only fall back to a private temporary folder when Spark runs in local mode
and nothing was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "spark.tabkit.work.dir"
# State store that keeps streaming state on the executors' local disk (large keyed state).
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "tabkit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the library relies on (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder of the session, registered with the context.

    Uses ``spark.checkpoint.dir`` when set. In local mode without that
    setting a fresh temporary folder is made and recorded in the session,
    so later calls reuse it. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tabkit-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession) -> str:
    """Shared folder for saved models and result tables of query runs.

    ``spark.tabkit.work.dir`` when set, else a ``tabkit-work`` folder beside
    the checkpoints.
    """
    configured = spark.conf.get(WORK_CONF, None)
    if configured:
        return configured
    return _join(checkpoint_dir(spark), "tabkit-work")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work folder (not created)."""
    return _join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)
