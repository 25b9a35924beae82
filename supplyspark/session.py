"""Session defaults and the shared work folder.

Jobs that materialise intermediate results write them under the folder the
cluster names in `spark.checkpoint.dir`, which every executor can read.  Only
a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "supplyspark", **conf: str) -> SparkSession:
    """A session with adaptive execution on and a UTC clock; extra settings override the defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="supplyspark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def table_home(spark: SparkSession) -> str:
    """Where tables live under their names: in the configured warehouse, which outlives the application."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/supplyspark"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-private folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """File-system path for a `file:` URI, for the few steps that talk to the local disk."""
    return path[len("file:"):] if path.startswith("file:") else path
