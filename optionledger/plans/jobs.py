"""Publishing jobs of the daily costing run.

Layout under an output root::

    raw/option_sales, raw/option_costs, raw/vehicle_lines   replaced each load
    clean/sales, clean/options, clean/vehicle_lines         one run date each
    clean/single_costs                                      one cost row per model and option, replaced
    quarantine/options                                      one run date
    quarantine/repeated_costs                               rows that single_costs leaves out, replaced
    enriched                                                one run date
    curated                                                 every run date (history)
    report                                                  one CSV file, replaced

Order matters: the cost audit is taken while the costed lines are written to
scratch storage, and the gate decides before the enriched or curated layer is
touched. A run for a date that was already published replaces that date, so a
repeated or restarted run leaves exactly one run's rows.
"""

from __future__ import annotations

import datetime as dt
from contextlib import nullcontext
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionledger import schemas
from optionledger.functions.dates import as_date, run_date_literal
from optionledger.functions.money import exact_sum, zero_sum
from optionledger.operators import costing, labels
from optionledger.operators.audits import audited
from optionledger.plans.pipeline import CostingRun
from optionledger.settings import DEFAULT_COST_RATIO
from optionledger.sinks.files import export_csv
from optionledger.sinks.layers import one_file_per_task, replace_table, write_layer
from optionledger.sources import landing
from optionledger.sources.layers import register_external_table, scan_layer, scan_partitioned


@dataclass(frozen=True)
class Layout:
    root: str

    def __getattr__(self, name: str) -> str:
        paths = {
            "raw_sales": "raw/option_sales",
            "raw_options": "raw/option_costs",
            "raw_lines": "raw/vehicle_lines",
            "clean_sales": "clean/sales",
            "clean_options": "clean/options",
            "clean_vehicle_lines": "clean/vehicle_lines",
            "quarantine_options": "quarantine/options",
            "quarantine_sales": "quarantine/sales",
            "quarantine_costs": "quarantine/repeated_costs",
            "single_costs": "clean/single_costs",
            "enriched": "enriched",
            "curated": "curated",
            "report": "report",
        }
        if name in paths:
            return f"{self.root.rstrip('/')}/{paths[name]}"
        raise AttributeError(name)


# Clustering keys of each published layer.
CLUSTER_KEYS = {
    "clean_sales": ["vin", "option_code"],
    "clean_options": ["model", "option_code"],
    "clean_vehicle_lines": ["nameplate_code"],
    "enriched": ["vin", "option_code"],
    "curated": ["vin", "option_code"],
}


# Rows up to which a lookup is broadcast, so that lines stay in their order.
BROADCAST_LOOKUP = 1_000_000


def load_raw_sales(spark: SparkSession, landing_folder: str, layout: Layout) -> DataFrame:
    """Landing sales CSV files into the raw sales table; a malformed file changes nothing."""
    return replace_table(landing.read_sales_csv(spark, landing_folder), layout.raw_sales)


def load_raw_options(spark: SparkSession, landing_folder: str, layout: Layout) -> DataFrame:
    """Landing option cost CSV files (read leniently, as text) into the raw options table."""
    return replace_table(landing.read_options_csv(spark, landing_folder), layout.raw_options)


def load_raw_vehicle_lines(spark: SparkSession, landing_folder: str, layout: Layout) -> DataFrame:
    """Landing vehicle line CSV files (named by position) into the raw vehicle lines table."""
    return replace_table(landing.read_vehicle_lines_csv(spark, landing_folder), layout.raw_lines)


def publish_clean_sales(run: CostingRun, layout: Layout) -> DataFrame:
    write_layer(run.clustered_sales(), layout.clean_sales, run.run_date, CLUSTER_KEYS["clean_sales"], clustered=True)
    return scan_partitioned(run.raw_sales.sparkSession, layout.clean_sales, schemas.CLEAN_SALES, run.run_date)


def publish_clean_options(run: CostingRun, layout: Layout) -> DataFrame:
    """Quarantine rejected cost rows, then publish the valid ones."""
    spark = run.raw_options.sparkSession
    rejected = run.rejected_options().withColumn("run_date", run_date_literal(run.run_date))
    write_layer(rejected, layout.quarantine_options, run.run_date, [])
    write_layer(run.clean_options(), layout.clean_options, run.run_date, CLUSTER_KEYS["clean_options"])
    return scan_partitioned(spark, layout.clean_options, schemas.CLEAN_OPTIONS, run.run_date)


def publish_single_costs(run: CostingRun, layout: Layout) -> DataFrame:
    """Publish one cost row per model and option code; the rows left out go to a quarantine for review."""
    kept, dropped = costing.one_cost_per_key(run.clean_options())
    dropped.write.mode("overwrite").parquet(layout.quarantine_costs)
    kept.write.mode("overwrite").parquet(layout.single_costs)
    return run.raw_options.sparkSession.read.schema(kept.schema).parquet(layout.single_costs)


def publish_clean_vehicle_lines(run: CostingRun, layout: Layout) -> DataFrame:
    spark = run.raw_lines.sparkSession
    write_layer(run.clean_vehicle_lines(), layout.clean_vehicle_lines, run.run_date,
                CLUSTER_KEYS["clean_vehicle_lines"])
    return scan_partitioned(spark, layout.clean_vehicle_lines, schemas.CLEAN_VEHICLE_LINES, run.run_date)


def enriched_from_costed(looked_up: DataFrame, clean_lines: DataFrame, run_date) -> DataFrame:
    """Enriched rows from costed lines that still carry their lookups."""
    costed = looked_up.select(*costing.LINE_COLUMNS, "production_cost", "cost_rule")
    return labels.enrich(costed, clean_lines, run_date_literal(run_date))


def publish_enriched_costed(looked_up: DataFrame, clean_lines: DataFrame, layout: Layout, run_date,
                            ratio: Decimal = DEFAULT_COST_RATIO, clustered: bool = False) -> DataFrame:
    """Audit the costed lines, stop on a failed gate, then publish the enriched layer.

    ``clustered`` says that the lines are in the order of the layers, which is then kept without a shuffle.
    """
    with one_file_per_task(looked_up.sparkSession) if clustered else nullcontext(), audited(looked_up, ratio) as costed:
        write_layer(enriched_from_costed(costed, clean_lines, run_date), layout.enriched, run_date,
                    CLUSTER_KEYS["enriched"], clustered=clustered)
    return scan_partitioned(looked_up.sparkSession, layout.enriched, schemas.ENRICHED, run_date)


def publish_enriched(clean_sales: DataFrame, clean_options: DataFrame, clean_lines: DataFrame,
                     layout: Layout, run_date, ratio: Decimal = DEFAULT_COST_RATIO,
                     clustered: bool = False) -> DataFrame:
    """Cost the clean lines, audit them, stop on a failed gate, then publish the enriched layer.

    ``clustered`` says that ``clean_sales`` is in the order of the layers. Joins with broadcast lookups keep it.
    """
    clustered = clustered and all(lookup.count() <= BROADCAST_LOOKUP for lookup in (clean_options, clean_lines))
    if clustered:
        clean_options, clean_lines = F.broadcast(clean_options), F.broadcast(clean_lines)
    looked_up = costing.costed_with_lookups(clean_sales, clean_options, ratio)
    return publish_enriched_costed(looked_up, clean_lines, layout, run_date, ratio, clustered)


def publish_curated(enriched: DataFrame, layout: Layout, run_date, table: str | None = None,
                    export: bool = True, published: bool = False) -> DataFrame:
    """Add profit, replace the date in the curated history, export the report and register the table.

    ``published`` says that ``enriched`` reads the published enriched layer, whose clustering is then kept.
    """
    spark = enriched.sparkSession
    curated = schemas.conform(labels.add_profit(enriched), schemas.CURATED)
    write_layer(curated, layout.curated, run_date, CLUSTER_KEYS["curated"], keep_history=True,
                clustered=published)
    rows = scan_partitioned(spark, layout.curated, schemas.CURATED, run_date)
    if export:
        export_csv(rows, layout.report)
    if table:
        register_external_table(spark, table, layout.curated, schemas.CURATED)
    return rows


def publish_run(run: CostingRun, layout: Layout, table: str | None = None) -> DataFrame:
    """Clean, enrich and curate one run date from raw inputs; returns the curated rows of the date."""
    clean_sales = publish_clean_sales(run, layout)
    clean_options = publish_clean_options(run, layout)
    clean_lines = publish_clean_vehicle_lines(run, layout)
    enriched = publish_enriched(clean_sales, clean_options, clean_lines, layout, run.run_date, run.ratio, clustered=True)
    return publish_curated(enriched, layout, run.run_date, table, published=True)


def daily_costing_run(spark: SparkSession, sales_folder: str, costs_folder: str, lines_folder: str,
                      output_root: str, run_date: str | dt.date, ratio: Decimal = DEFAULT_COST_RATIO,
                      table: str | None = None) -> DataFrame:
    """From landed CSV files to every layer and the report, for one run date.

    Any read error or a failed gate raises before the enriched and curated
    layers change. Returns the curated rows of the date, read back.
    """
    layout = Layout(output_root)
    sales = load_raw_sales(spark, sales_folder, layout)
    options = load_raw_options(spark, costs_folder, layout)
    lines = load_raw_vehicle_lines(spark, lines_folder, layout)
    run = CostingRun(sales, options, lines, as_date(run_date), Decimal(ratio))
    return publish_run(run, layout, table)


def layer_dates(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row counts per published layer and run date."""
    parts = []
    for name, path, schema in [
        ("clean_sales", layout.clean_sales, schemas.CLEAN_SALES),
        ("clean_options", layout.clean_options, schemas.CLEAN_OPTIONS),
        ("clean_vehicle_lines", layout.clean_vehicle_lines, schemas.CLEAN_VEHICLE_LINES),
        ("enriched", layout.enriched, schemas.ENRICHED),
        ("curated", layout.curated, schemas.CURATED),
    ]:
        parts.append(
            scan_layer(spark, path, schema).groupBy("run_date").agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count")
            ).select(F.lit(name).alias("layer"), "run_date", "row_count")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profit_trend(curated_history: DataFrame) -> DataFrame:
    """Lines, sales and profit per run date of a curated history."""
    return curated_history.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("net_sales_price").alias("total_sales"),
        zero_sum("profit_per_transaction").alias("total_profit"),
    )


def snapshot_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Lines added, removed or with changed profit between two curated snapshots.

    Fan-out copies are summed per line, null keys equal. Both snapshots are
    grouped together, so lines dealt by VIN stay where they are.
    """
    sides = {"profit_r1": first, "profit_r2": second}
    key, profit = list(schemas.NET_KEY), "profit_per_transaction"
    both = [df.select(*key, F.lit(name).alias("_side"), profit) for name, df in sides.items()]
    of = {name: F.col("_side") == F.lit(name) for name in sides}
    sums = both[0].unionByName(both[1]).groupBy(*key).agg(
        *[exact_sum(F.when(of[name], F.col(profit))).alias(name) for name in sides],
        *[F.bool_or(of[name]).alias(f"_in_{name}") for name in sides])
    status = (
        F.when(~F.col("_in_profit_r1"), F.lit("added"))
        .when(~F.col("_in_profit_r2"), F.lit("removed"))
        .when(~F.col("profit_r1").eqNullSafe(F.col("profit_r2")), F.lit("changed"))
    )
    return sums.select(*key, status.alias("status"), *sides).where(F.col("status").isNotNull())
