"""Writers of date-partitioned layers and replaced tables.

Layers are Parquet folders partitioned by ``run_date=yyyyMMdd``. Within a
date, rows are range-partitioned and sorted on the clustering keys, so each
file covers a narrow key range and Parquet min/max statistics let readers
skip files and row groups. The range boundaries come from a sample, so a
large layer is split evenly even when a few keys are frequent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from optionledger.functions.dates import folder_value
from optionledger.session import scratch_folder


# Layers and scratch copies are written once and read a few times, so size matters more than speed.
COMPRESSION = "zstd"


def stamp_run_date(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Add or replace ``run_date`` as the ``yyyyMMdd`` text of the run date (the folder value)."""
    cols = [c for c in df.columns if c != "run_date"]
    return df.select(*cols, F.lit(folder_value(run_date)).alias("run_date"))


_stamped = stamp_run_date


def write_layer(df: DataFrame, path: str, run_date: str | dt.date, cluster_by: Sequence[str],
                keep_history: bool = False, clustered: bool = False) -> None:
    """Publish one run date of a layer.

    ``keep_history=False`` replaces the whole layer, so it holds only this
    date. ``keep_history=True`` replaces only this date's folder and keeps the
    others (dynamic partition overwrite: the new folder is swapped in when the
    job commits, so a failed or repeated run never doubles or loses rows).
    ``clustered`` says that ``df`` is in that order already, as when it only
    reads a layer clustered by the same keys: its files are then taken over one
    by one, without another shuffle.
    """
    out = _stamped(df, run_date)
    if cluster_by and not clustered:
        out = out.repartitionByRange(*[F.col(c).asc_nulls_first() for c in cluster_by])
        out = out.sortWithinPartitions(*cluster_by)
    written = Observation("written rows")
    out = out.observe(written, F.count(F.lit(1)).alias("rows"))
    with one_file_per_task(df.sparkSession) if clustered else nullcontext():
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic" if keep_history else "static")
            .option("compression", COMPRESSION)
            .partitionBy("run_date")
            .parquet(path)
        )
    if keep_history and not written.get["rows"]:
        # Without rows no date is overwritten: an empty file takes the place of the date's old rows.
        df.drop("run_date").limit(0).write.mode("overwrite").parquet(f"{path}/run_date={folder_value(run_date)}")


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Within the block, no task reads more than one file, so key ranges of files stay apart."""
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        spark.conf.set(cost, before)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def replace_table(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Replace a Parquet table with ``df`` only once ``df`` is fully computed.

    Rows are first written to a staging folder made for this call, so an
    error while computing them (a malformed input line, for example) leaves
    the table as it was. The table is then replaced from the staged files and
    the staging folder removed. Returns a read of the new table.
    """
    spark = df.sparkSession
    staging = scratch_folder(spark, "staging")
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    delete_own_folder(spark, staging)
    if table:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage (a later write may then replace the files ``df``
    was read from) and lets several consumers share one computation. The
    folder lives on the cluster's shared checkpoint location.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def materialized(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """:func:`materialize` for the duration of a block; the folder is removed afterwards."""
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        delete_own_folder(spark, folder)
