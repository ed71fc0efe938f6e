"""Landing file deliveries: lateness, re-sends and the latest copy of each file.

A delivery is the set of sales rows sharing ``source_file`` and
``ingested_at``. Elapsed times are measured from the extract date's 00:00
UTC with epoch arithmetic, so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionledger.functions.dates import MICROS_PER_DAY, hours_after_midnight, micros_after_midnight
from optionledger.schemas import SALES_COLUMNS


def delivery_lag(sales: DataFrame) -> DataFrame:
    """Per landing file: extract date, deliveries, first and last arrival, rows and lag."""
    per_file = sales.groupBy("source_file").agg(
        F.min("extract_date").alias("extract_date"),
        F.count_distinct("ingested_at").cast("bigint").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    return per_file.withColumn("lag_hours", hours_after_midnight("first_ingested_at", "extract_date"))


def late_extracts(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """Extract dates with rows landing ``min_days`` days or more after the date."""
    lag = micros_after_midnight("ingested_at", "extract_date")
    late = sales.where(lag >= F.lit(min_days * MICROS_PER_DAY)).withColumn("_lag", lag)
    return late.groupBy("extract_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
        F.floor(F.max("_lag") / F.lit(MICROS_PER_DAY)).cast("int").alias("max_days_late"),
    )


def redelivered_files(sales: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every copy holds the same rows.

    Copies are compared exactly: per file and distinct row, the row must be
    in every delivery with the same multiplicity. Only the rows of files with
    several deliveries are shuffled for that; their list, one row per file, is
    broadcast.
    """
    per_delivery = sales.groupBy("source_file", "ingested_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = per_delivery.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min_by("_rows", "ingested_at").cast("bigint").alias("first_rows"),
        F.max_by("_rows", "ingested_at").cast("bigint").alias("last_rows"),
    ).where(F.col("deliveries") >= 2)
    resent = sales.join(F.broadcast(per_file.select("source_file")), "source_file", "left_semi")
    per_delivery_row = resent.groupBy("source_file", "ingested_at", *SALES_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    per_row = per_delivery_row.groupBy(
        "source_file", *SALES_COLUMNS
    ).agg(
        F.count(F.lit(1)).alias("_in"),
        F.min("_n").alias("_lo"),
        F.max("_n").alias("_hi"),
    )
    same_copies = per_row.join(per_file.select("source_file", "deliveries"), "source_file").groupBy(
        "source_file"
    ).agg(F.bool_and((F.col("_in") == F.col("deliveries")) & (F.col("_lo") == F.col("_hi"))).alias("identical"))
    return per_file.join(same_copies, "source_file", "left").select(
        "source_file", "deliveries", "first_rows", "last_rows", F.coalesce("identical", F.lit(True)).alias("identical")
    )


def latest_delivery(sales: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery, all columns unchanged."""
    latest = sales.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at"))
    # One row per landing file; adaptive execution broadcasts it when its
    # measured size allows, without a separate counting pass over the sales.
    kept = sales.join(latest, ["source_file", "ingested_at"], "left_semi")
    return kept.select(*sales.columns)

