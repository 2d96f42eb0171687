"""Session construction and the shared folders jobs write to.

Jobs never invent machine-local folders. Output goes to the store root, read
from the session setting ``carbonlens.store.dir``; when that is unset it sits
under ``spark.sql.warehouse.dir``, the folder the cluster already shares for
managed tables. Lineage is cut with ``DataFrame.checkpoint()`` in the folder
named by ``spark.checkpoint.dir``; only when the session names none do we set
one, under the store root.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

STORE_DIR_KEY = "carbonlens.store.dir"


def build_session(master: str | None = None, app_name: str = "carbonlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that joins against dimensions become broadcast joins only
    when their measured size is under the threshold, small shuffle partitions
    are coalesced and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_id() -> str:
    """A sortable, unique id for one job run; names the folders it writes."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def store_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    root = spark.conf.get(STORE_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse.rstrip("/"), "carbonlens")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set under the store root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or os.path.join(store_root(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")
