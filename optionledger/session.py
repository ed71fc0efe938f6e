"""Spark session helpers.

Jobs take an existing session. These helpers build one for local runs and
find the shared folder that jobs may use for scratch output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "optionledger",
                  shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session tuned for this workload.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins split at run time; the session clock is UTC so that dates
    derived from timestamps never depend on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``. When the setting is unset,
    as in a local session, a folder under the session's warehouse location is
    registered instead, so scratch data never lands in a machine-local
    temporary folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = _join(warehouse, "_checkpoints")
        spark.sparkContext.setCheckpointDir(current)
        try:
            spark.conf.set("spark.checkpoint.dir", current)
        except Exception:
            # Some sessions refuse runtime changes of core settings; the
            # context's checkpoint folder set above is the one jobs read back.
            pass
    return current


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to one run."""
    return _join(checkpoint_root(spark), "optionledger", f"{purpose}-{uuid.uuid4().hex[:12]}")


# Bytes of Parquet files whose rows one task gets: in memory, rows and the tables they are grouped in take some 100 times as much.
BYTES_PER_TASK = 6 << 20


def tasks_for(rows: DataFrame) -> int | None:
    """Tasks to deal large stored ``rows`` to, so that the share of each fits in memory; None for small ones.

    Rows that are not in files have no known size, which Spark gives as exabytes; they count as small.
    """
    stored = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    tasks = -(-stored // BYTES_PER_TASK)
    return tasks if rows.sparkSession.sparkContext.defaultParallelism < tasks < 1_000_000 else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can open."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
        while base.startswith("//"):
            base = base[1:]
    return "/".join([base, *parts]) if "://" in base else os.path.join(base, *parts)
