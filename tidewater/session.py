"""Session helpers: where jobs keep their stored tables and checkpoints.

Jobs never pick a machine-local folder on their own.  Stored tables,
streaming checkpoints and lineage cuts all go under the shared folder the
cluster names in ``spark.checkpoint.dir``.  When that setting is absent (for
example in a local session) the warehouse folder of the session is used,
which on a cluster is shared storage as well.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext); falls back to ``<warehouse>/_tidewater`` and registers it
    as the checkpoint directory so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tidewater"
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a random sub-folder; use what Spark reports.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
