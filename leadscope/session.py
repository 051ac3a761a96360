"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are read as wall-clock
# values, AQE re-plans joins and coalesces small shuffles, skewed join
# partitions are split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Jobs build wide plans; recording the caller of every column expression would slow that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "leadscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, bundles and stream checkpoints below it, so that
    every executor can read them and lineage can be cut there. A local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # One machine: a fresh local folder is shared by every task of this session.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-leadscope-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/leadscope/{name}/{uuid.uuid4().hex}"


def cut_lineage(df, keep_partitioning: bool = False):
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame.

    With ``keep_partitioning`` later jobs know how its rows are dealt out and need not shuffle
    them again by the same key. An adaptive plan cannot tell, so ``df`` gets a fixed one.
    """
    shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    if not keep_partitioning:
        return df.checkpoint(eager=True)
    key = "spark.sql.adaptive.enabled"
    before = df.sparkSession.conf.get(key)
    df.sparkSession.conf.set(key, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        df.sparkSession.conf.set(key, before)


def release(*frames) -> None:
    """Delete what ``cut_lineage`` stored for these frames. They, and frames that still read them, end with this."""
    for df in frames:
        stored = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        if stored.isDefined():
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(stored.get())
            path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
