"""Streaming jobs over landed sales files.

Each ``run_*`` function drains what has landed (``availableNow``), then
returns the job's table. Rerunning with the same checkpoint resumes where
the last run stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optionledger import schemas
from optionledger.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from optionledger.operators import costing, labels
from optionledger.operators.audits import audited
from optionledger.operators.cleaning import net_sales, split_model_text
from optionledger.settings import DEFAULT_COST_RATIO
from optionledger.schemas import SALES_COLUMNS
from optionledger.sinks.batches import BatchTable
from optionledger.sinks.layers import materialized


def sales_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed sales files as a stream, oldest file first, with the declared schema."""
    reader = spark.readStream.schema(schemas.OPTION_SALES).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


# State on local disk: the rows seen so far outgrow the memory of the executors. A batch saves only its changes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within the block keep their state in RocksDB; a checkpoint goes on with the store it began with."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Ingest -------------------------------------------------------------------

def run_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Append every landed row to the raw sales table exactly once."""
    stream = sales_stream(spark, landing, files_per_trigger)
    _drain(stream.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
    return spark.read.schema(schemas.OPTION_SALES).parquet(table)


# Deduplication --------------------------------------------------------------

def first_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct six sales columns and arrival time; copies collapse before they are shuffled."""
    landed = F.min(F.struct("source_file", "extract_date")).alias("_landed")
    return rows.groupBy(*SALES_COLUMNS, "ingested_at").agg(landed).select(
        *SALES_COLUMNS, "_landed.source_file", "_landed.extract_date", "ingested_at")


def without_repeats(arrived: DataFrame, seen: DataFrame, window_days: int = 7) -> DataFrame:
    """Rows of ``arrived`` without an equal row (six sales columns, nulls equal) at most ``window_days`` earlier.

    Both are :func:`first_copies`. Earlier rows count whether they were kept
    or not, and a row in ``seen`` also stands for those that arrive with it.
    """
    both = seen.withColumn("_new", F.lit(False)).unionByName(arrived.withColumn("_new", F.lit(True)))
    before = F.lag("ingested_at").over(Window.partitionBy(*SALES_COLUMNS).orderBy("ingested_at", "_new"))
    gap = F.unix_micros("ingested_at") - F.unix_micros("_before")
    repeated = F.coalesce(gap <= window_days * MICROS_PER_DAY, F.lit(False))
    return both.withColumn("_before", before).where(F.col("_new") & ~repeated).drop("_new", "_before")


def run_dedup(spark: SparkSession, landing: str, table: str, checkpoint: str,
              files_per_trigger: int | None = None, window_days: int = 7) -> DataFrame:
    """Landed rows without those that repeat a row of the last ``window_days``.

    Each batch is compared with the rows seen before it. They are stored by
    arrival day below the checkpoint, so a batch reads only the days that
    its window reaches. A batch that is run again replaces its own rows.
    """
    seen_path = f"{checkpoint}/seen"
    day = F.floor(F.unix_micros("ingested_at") / MICROS_PER_DAY).cast("int")
    stored = T.StructType([*schemas.OPTION_SALES.fields, T.StructField("batch", T.LongType()),
                           T.StructField("day", T.IntegerType())])

    def keep(batch: DataFrame, batch_id: int) -> None:
        with materialized(first_copies(batch), "arrived") as arrived:
            days = arrived.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
            seen = arrived.limit(0)
            if batch_id and days["first"] is not None:
                seen = batch.sparkSession.read.schema(stored).parquet(seen_path).where(
                    (F.col("batch") < batch_id) & F.col("day").between(days["first"] - window_days, days["last"])
                ).select(*arrived.columns)
            without_repeats(arrived, seen, window_days).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
            # Few files per day, and several for a large one.
            arrived.withColumn("day", day).hint("rebalance", "day").write.mode("overwrite") \
                .partitionBy("day").parquet(f"{seen_path}/batch={batch_id}")

    _drain(sales_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(keep), checkpoint)
    return spark.read.schema(schemas.OPTION_SALES).parquet(table).select(*schemas.OPTION_SALES.fieldNames())


# Running net sales ------------------------------------------------------------

NET_SCHEMA = T.StructType([f for f in schemas.CLEAN_SALES.fields if f.name != "run_date"])


def net_stream(stream: DataFrame) -> DataFrame:
    """Running net quantity and price per sales key over all rows landed so far.

    Rows equal in the six sales columns count once, however far apart they
    land; the aggregation emits the new totals of each key it changed.
    """
    distinct_rows = stream.select(*SALES_COLUMNS).dropDuplicates(SALES_COLUMNS)
    return net_sales(split_model_text(distinct_rows))


def run_net(spark: SparkSession, landing: str, table: str, checkpoint: str,
            files_per_trigger: int | None = None) -> DataFrame:
    """Keep the net sales table current: each batch replaces the totals of the keys it changed."""
    current = BatchTable(spark, table, NET_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        with materialized(batch, "changed-keys") as changed:
            current.apply(batch_id, changed, changed)

    netted = net_stream(sales_stream(spark, landing, files_per_trigger))
    with state_on_disk(spark):
        _drain(netted.writeStream.outputMode("update").foreachBatch(update), checkpoint)
    return current.read()


# Late file alerts ----------------------------------------------------------------

# Files of one arrival may land in several batches.
ARRIVAL_DELAY = "1 hour"
ALERT_COLUMNS = ["source_file", "extract_date", "ingested_at", "rows", "hours_late"]


def _late_rows(stream: DataFrame, min_hours: int) -> DataFrame:
    lag = F.unix_micros("ingested_at") - F.unix_date("extract_date").cast("long") * F.lit(MICROS_PER_DAY)
    return stream.where(lag > F.lit(min_hours * MICROS_PER_HOUR))


def _alerts(grouped: DataFrame) -> DataFrame:
    hours = (F.unix_micros("ingested_at") - F.unix_date("extract_date").cast("long") * F.lit(MICROS_PER_DAY)) \
        .cast("double") / F.lit(float(MICROS_PER_HOUR))
    return grouped.select("source_file", "extract_date", "ingested_at", F.col("rows").cast("bigint"),
                          hours.alias("hours_late"))


def alert_stream(stream: DataFrame, min_hours: int = 48) -> DataFrame:
    """One alert per late delivery, emitted once the next delivery has arrived.

    A delivery shares one arrival time, so it is complete once an arrival more
    than ``ARRIVAL_DELAY`` later is seen. Deliveries on time count for that too.
    """
    late = _late_rows(stream.withWatermark("ingested_at", ARRIVAL_DELAY), min_hours)
    grouped = late.groupBy("source_file", "extract_date", "ingested_at").agg(F.count(F.lit(1)).alias("rows"))
    return _alerts(grouped)


def run_late_file_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = None, min_hours: int = 48,
                         finalize: bool = True) -> DataFrame:
    """Late delivery alerts; ``finalize`` also closes the deliveries still open at the end of a backfill."""
    alerts = alert_stream(sales_stream(spark, landing, files_per_trigger), min_hours)
    _drain(alerts.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
    emitted = spark.read.parquet(table).select(*ALERT_COLUMNS)
    if not finalize:
        return emitted
    landed = spark.read.schema(schemas.OPTION_SALES).parquet(landing)
    open_rows = _late_rows(landed, min_hours).join(
        emitted.select("source_file", "ingested_at"), ["source_file", "ingested_at"], "left_anti")
    tail = _alerts(open_rows.groupBy("source_file", "extract_date", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows")))
    return emitted.unionByName(tail)


# Daily revenue --------------------------------------------------------------------

TOTALS = T.StructType([
    T.StructField("extract_date", T.DateType()),
    T.StructField("on_time_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("revenue", schemas.MONEY),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("batch", T.LongType()),
])
CLOSED = T.StructType([f for f in TOTALS.fields if f.name not in ("late_rows", "last_arrival")])


def _closing(close_days: int):
    """Microsecond at which an extract date closes."""
    return (F.unix_date("extract_date").cast("long") + close_days) * F.lit(MICROS_PER_DAY)


def daily_revenue(sales: DataFrame, close_days: int = 8) -> DataFrame:
    """Per extract date: on-time and late rows, the revenue of on-time ones and the last arrival.

    A row is on time if it arrived before its date closed, at 00:00 UTC
    ``close_days`` later. That depends on the row alone, so the figures of a
    closed date stay as they are, but for its late rows.
    """
    on_time = F.coalesce(F.unix_micros("ingested_at") < _closing(close_days), F.lit(False))
    revenue = F.coalesce(F.sum(F.when(on_time, F.col("sales_price"))), F.lit(Decimal(0)))
    return sales.where(F.col("extract_date").isNotNull()).groupBy("extract_date").agg(
        F.count_if(on_time).alias("on_time_rows"), F.count_if(~on_time).alias("late_rows"),
        revenue.cast(schemas.MONEY).alias("revenue"), F.max("ingested_at").alias("last_arrival"))


def run_daily_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      files_per_trigger: int | None = None, close_days: int = 8,
                      finalize: bool = True) -> DataFrame:
    """Revenue per closed extract date, with the rows that came too late for it.

    A date closes when an arrival has passed its closing time. Its on-time
    rows and revenue are then added to ``table/closed``, once. ``table/totals``
    holds a row per date after each batch, for the late rows, which go on
    being counted. ``finalize`` also reports the dates still open, as at the
    end of a backfill.
    """
    closed_path, totals_path = f"{table}/closed", f"{table}/totals"

    def close(totals: DataFrame, batch_id: int) -> None:
        session, folder = totals.sparkSession, f"{totals_path}/batch={batch_id}"
        totals.coalesce(1).write.mode("overwrite").parquet(folder)
        dates = session.read.schema(TOTALS).parquet(folder)
        arrival = dates.agg(F.max(F.unix_micros("last_arrival")).alias("last")).first()["last"]
        due = dates.where(_closing(close_days) <= F.lit(arrival)).select("extract_date", "on_time_rows", "revenue")
        if batch_id:
            earlier = session.read.schema(CLOSED).parquet(closed_path).where(F.col("batch") < batch_id)
            due = due.join(earlier.select("extract_date"), "extract_date", "left_anti")
        due.coalesce(1).write.mode("overwrite").parquet(f"{closed_path}/batch={batch_id}")

    totals = daily_revenue(sales_stream(spark, landing, files_per_trigger), close_days)
    _drain(totals.writeStream.outputMode("complete").foreachBatch(close), checkpoint)
    written = spark.read.schema(TOTALS).parquet(totals_path)
    newest = written.where(F.col("batch") == F.lit(written.agg(F.max("batch").alias("batch")).first()["batch"]))
    closed = spark.read.schema(CLOSED).parquet(closed_path).drop("batch")
    columns = ["extract_date", "on_time_rows", "late_rows", "revenue"]
    reported = closed.join(newest.select("extract_date", "late_rows"), "extract_date").select(*columns)
    if finalize:
        reported = reported.unionByName(newest.join(closed, "extract_date", "left_anti").select(*columns))
    return reported


# Daily upsert and incremental costing ---------------------------------------------------


CURATED_STORE = T.StructType([f for f in schemas.CURATED.fields if f.name != "run_date"])


def run_incremental(spark: SparkSession, landing: str, root: str, checkpoint: str,
                    clean_options: DataFrame | None = None, clean_lines: DataFrame | None = None,
                    ratio: Decimal | None = None, files_per_trigger: int | None = 1) -> None:
    """Merge each landed batch into the clean sales table and, with lookups given, re-curate it.

    The state store keeps the distinct raw rows and each key's running
    totals, so only the keys that a batch changed are netted again. Their new
    totals replace the old ones in ``root/clean_sales``. With
    ``clean_options`` and ``clean_lines``, the changed keys are also re-costed
    and re-labelled, the cost audit gates the batch, and their curated rows
    (fan-out copies included) replace the old ones in ``root/curated``; a key
    whose net price became null is removed.
    """
    cost_ratio = ratio if ratio is not None else DEFAULT_COST_RATIO
    clean_sales = BatchTable(spark, f"{root}/clean_sales", NET_SCHEMA)
    curated = BatchTable(spark, f"{root}/curated", CURATED_STORE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        with materialized(batch, "changed-keys") as changed:
            if clean_options is not None and clean_lines is not None:
                with audited(costing.costed_with_lookups(changed, clean_options, cost_ratio), cost_ratio) as looked_up:
                    costed = looked_up.select(*costing.LINE_COLUMNS, "production_cost", "cost_rule")
                    curated.apply(batch_id, changed, labels.add_profit(labels.enrich(costed, clean_lines)))
            clean_sales.apply(batch_id, changed, changed)

    netted = net_stream(sales_stream(spark, landing, files_per_trigger))
    with state_on_disk(spark):
        _drain(netted.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def incremental_clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """The clean sales table kept by :func:`run_incremental`."""
    return BatchTable(spark, f"{root}/clean_sales", NET_SCHEMA).read()


def incremental_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated rows kept by :func:`run_incremental`."""
    return BatchTable(spark, f"{root}/curated", CURATED_STORE).read()
