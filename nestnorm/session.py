"""Session helpers: building a session and finding shared scratch storage.

Jobs that write intermediate or versioned tables put them under the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared storage (HDFS, object
store), so it is read from the session and never invented. Only a ``local`` master without
a configured folder gets a private temporary folder, because there the driver and the
executors share one file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "nestnorm", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution stays on so shuffle partition counts, skewed joins and small
    broadcasts are decided at run time from real sizes. Parquet aggregate pushdown lets
    the loads read a stored table's row count and highest position from file footers.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and table versions.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the master is
    local, a new temporary folder is made and set as the checkpoint folder; on a cluster
    an unset folder is an error, since a machine-local path would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="nestnorm-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/nestnorm/{job}/{uuid.uuid4().hex}"
