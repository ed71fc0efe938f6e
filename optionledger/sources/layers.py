"""Readers of published layers: date-partitioned Parquet folders.

A layer folder holds ``run_date=yyyyMMdd`` sub-folders. The partition value is
read as text (so it is never inferred as an integer) and then parsed as a
date; a folder name that is not a date fails the read. Only ``*.parquet``
files are read, so success flags, ready markers and checksum files beside
the data are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optionledger import schemas
from optionledger.functions.dates import folder_value, parse_folder_date


class PartitionValueError(ValueError):
    """A partition folder name that is not a valid ``yyyyMMdd`` date."""


def _raw_reader(spark: SparkSession, path: str, schema: T.StructType):
    return (
        spark.read.schema(schemas.stored(schema))
        .option("basePath", path)
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def folder_values(spark: SparkSession, path: str, column: str = "run_date") -> list[str]:
    """The ``column=`` folder values directly under ``path`` (one listing, no data files)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + f"/{column}=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    return [s.getPath().getName()[len(column) + 1:] for s in statuses if s.isDirectory()]


def _check_folder_dates(spark: SparkSession, path: str) -> None:
    """Validate every partition folder name of a layer before reading it."""
    for value in folder_values(spark, path):
        try:
            dt.datetime.strptime(value, "%Y%m%d")
        except ValueError as exc:
            raise PartitionValueError(f"partition folder run_date={value} is not a yyyyMMdd date") from exc


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[
            parse_folder_date("run_date").alias("run_date") if f.name == "run_date" else F.col(f.name)
            for f in schema.fields
        ]
    )


def scan_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All dates of a layer, ``run_date`` typed as a date."""
    _check_folder_dates(spark, path)
    return _typed(_raw_reader(spark, path, schema), schema)


def scan_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     run_date: str | dt.date | None) -> DataFrame:
    """One run date of a layer, read from its folder only.

    The filter is on the partition text, so Spark prunes the other folders
    before listing their files. An absent date gives no rows.
    """
    _check_folder_dates(spark, path)
    raw = _raw_reader(spark, path, schema)
    if run_date is not None:
        raw = raw.where(F.col("run_date") == F.lit(folder_value(run_date)))
    return _typed(raw, schema)


def scan_data_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the Parquet data files of a layer, side files ignored."""
    return scan_layer(spark, path, schema)


def register_external_table(spark: SparkSession, table: str, path: str, schema: T.StructType) -> DataFrame:
    """Create or replace a catalog table over a partitioned folder, without copying files.

    The table keeps the folder text as its partition column; all partitions
    are discovered, and the returned read types ``run_date`` as a date.
    """
    stored = schemas.stored(schema)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet "
        f"PARTITIONED BY (run_date) LOCATION '{path}' "
        "OPTIONS (pathGlobFilter '*.parquet')"
    )
    _check_folder_dates(spark, path)
    spark.catalog.recoverPartitions(table)
    return _typed(spark.table(table), schema)
