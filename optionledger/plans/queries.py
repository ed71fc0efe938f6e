"""Named queries over the three input tables, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``option_sales.parquet``, ``option_costs.parquet`` and
``vehicle_lines.parquet``. Reports are computed from the raw tables through
the costing dataflow for one run date; publishing jobs write their layers to
a fresh folder under the session's checkpoint location and return what they
published, read back.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionledger import schemas
from optionledger.functions.dates import as_date
from optionledger.operators import costing, deliveries, demand, estimates, quality, reports, sales
from optionledger.operators.cleaning import rejected_options
from optionledger.plans import jobs
from optionledger.plans.pipeline import CostingRun
from optionledger.session import scratch_folder
from optionledger.settings import DEFAULT_COST_RATIO, DEFAULT_RUN_DATE
from optionledger.sinks.layers import replace_table
from optionledger.sources import tables


def _run(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
         ratio: Decimal = DEFAULT_COST_RATIO, by_vehicle: bool = False) -> CostingRun:
    return CostingRun.from_tables(spark, tables_dir, run_date, ratio, by_vehicle)


# Cleaning -----------------------------------------------------------------

def dedup_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows distinct over the six sales columns."""
    return CostingRun.from_tables(spark, tables_dir, by_vehicle=True).deduped()


def model_text_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct model text with the model code and name cleaning derives."""
    return quality.model_text_split(tables.read_option_sales(spark, tables_dir))


def clean_sales_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the clean sales layer for the run date and return it."""
    layout = jobs.Layout(scratch_folder(spark, "clean-sales"))
    return jobs.publish_clean_sales(_run(spark, tables_dir, run_date), layout)


def clean_options_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Quarantine bad cost rows, publish the clean options layer and return it."""
    layout = jobs.Layout(scratch_folder(spark, "clean-options"))
    return jobs.publish_clean_options(_run(spark, tables_dir, run_date), layout)


def clean_vehicle_lines_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the clean vehicle lines layer and return it."""
    layout = jobs.Layout(scratch_folder(spark, "clean-lines"))
    return jobs.publish_clean_vehicle_lines(_run(spark, tables_dir, run_date), layout)


# Costing ------------------------------------------------------------------

def average_option_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average non-zero material cost per option code, the third cost rule's lookup."""
    return costing.average_cost(_run(spark, tables_dir).clean_options())


def production_cost_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced net lines with production cost and the rule that set it."""
    return _run(spark, tables_dir).costed()


def enrich_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Gate the costs, publish the enriched layer and return it."""
    run = _run(spark, tables_dir, run_date)
    layout = jobs.Layout(scratch_folder(spark, "enrich"))
    return jobs.publish_enriched(run.clustered_sales(), run.clean_options(), run.clean_vehicle_lines(), layout,
                                 run.run_date, run.ratio, clustered=True)


def curate_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish enriched and curated layers, export the report, register the table."""
    run = _run(spark, tables_dir, run_date)
    layout = jobs.Layout(scratch_folder(spark, "curate"))
    enriched = jobs.publish_enriched(run.clustered_sales(), run.clean_options(), run.clean_vehicle_lines(), layout,
                                     run.run_date, run.ratio, clustered=True)
    return jobs.publish_curated(enriched, layout, run.run_date, table="curated_history", published=True)


def curated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows of the run date, computed without publishing."""
    return _run(spark, tables_dir, by_vehicle=True).curated()


# Reports ------------------------------------------------------------------

def total_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_totals(_run(spark, tables_dir).curated())


def profit_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_totals(_run(spark, tables_dir).curated(), ["brand"])


def profit_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_totals(_run(spark, tables_dir).curated(), ["platform"])


def profit_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_totals(_run(spark, tables_dir).curated(), ["model"])


def profit_by_option(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_totals(_run(spark, tables_dir).curated(), ["option_code"])


def profit_rollup_brand_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profit_rollup(_run(spark, tables_dir).curated(), "brand", "platform")


def cost_breakdown_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cost_by_rule(_run(spark, tables_dir).costed())


def cost_breakdown_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cost_by_label(_run(spark, tables_dir).curated())


def option_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.option_margin(_run(spark, tables_dir).curated())


def top_profit_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_profit_options(_run(spark, tables_dir).curated())


def vehicle_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_profit(_run(spark, tables_dir).curated())


def top_vehicles_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_vehicles_by_profit(_run(spark, tables_dir).curated())


def loss_making_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loss_making_lines(_run(spark, tables_dir).labelled())


def uncosted_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.uncosted_options(run.costed(), run.clean_options())


def suspicious_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspicious_costs(_run(spark, tables_dir).costed())


def cost_rule_mix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cost_rule_mix(_run(spark, tables_dir).costed())


def cost_coverage_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, how much revenue is costed from exact costs, averages or the fallback share."""
    return reports.cost_coverage(_run(spark, tables_dir).costed())


def row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir, by_vehicle=True)
    return reports.row_funnel([
        ("raw", run.raw_sales), ("distinct", run.deduped()), ("netted", run.clean_sales()),
        ("priced", run.priced()), ("costed", run.costed()), ("curated", run.curated()),
    ])


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.revenue_reconciliation([
        ("raw", run.raw_sales, "sales_price"), ("distinct", run.deduped(), "sales_price"),
        ("netted", run.clean_sales(), "net_sales_price"), ("priced", run.priced(), "net_sales_price"),
        ("curated", run.curated(), "net_sales_price"),
    ])


def cost_estimate_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the option average and the share of the price miss where the cost is known."""
    run = _run(spark, tables_dir)
    return costing.estimate_errors(run.costed(), run.clean_options(), run.ratio)


# Sales analyses -------------------------------------------------------------

def _dated_lines(run: CostingRun) -> DataFrame:
    return sales.dated_lines(run.raw_sales, run.clean_options(), run.clean_vehicle_lines(), run.ratio)


def profit_bridge(spark: SparkSession, tables_dir: str, second_period: str = "2026-07-01") -> DataFrame:
    """Each option's change in profit between two periods, by volume, price, cost and range."""
    return sales.profit_bridge(_dated_lines(_run(spark, tables_dir)), as_date(second_period))


def reversal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.reversal_summary(_run(spark, tables_dir).clean_sales())


def over_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.over_refunds(_run(spark, tables_dir).deduped())


def option_attach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.option_attach_rate(_run(spark, tables_dir).clean_sales())


def options_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.options_per_vehicle(_run(spark, tables_dir).clean_sales())


def vin_model_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.vin_model_conflicts(_run(spark, tables_dir).clean_sales())


def revenue_by_extract_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_extract_month(tables.read_option_sales(spark, tables_dir))


def margin_by_extract_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin per option code and month of first extract."""
    run = _run(spark, tables_dir)
    return sales.margin_by_extract_month(_dated_lines(run))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_outliers(_run(spark, tables_dir, by_vehicle=True).clean_sales())


def approx_distinct_vins_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_vins_by_model(tables.read_option_sales(spark, tables_dir))


def approx_price_quantiles_by_option(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_price_quantiles(_run(spark, tables_dir).clean_sales())


def approx_top_option_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.heavy_option_codes(tables.read_option_sales(spark, tables_dir))


def sample_curated_by_brand(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    return estimates.bernoulli_sample(_run(spark, tables_dir).curated(), 0.01, seed)


# Baskets and models -----------------------------------------------------------


# Data quality ---------------------------------------------------------------

def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_report(*tables.read_inputs(spark, tables_dir))


def null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_report(*tables.read_inputs(spark, tables_dir))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The files' own columns, not the expected ones.
    return quality.schema_report(*[spark.read.parquet(tables.table_path(tables_dir, name))
                                   for name in ("option_sales", "option_costs", "vehicle_lines")])


def non_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_options(tables.read_option_costs(spark, tables_dir))


def model_text_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.model_text_anomalies(tables.read_option_sales(spark, tables_dir))


def option_desc_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.option_desc_variants(_run(spark, tables_dir).deduped())


def option_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.option_code_counts(tables.read_option_sales(spark, tables_dir),
                                      tables.read_option_costs(spark, tables_dir))


def lookup_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return quality.lookup_key_conflicts(run.clean_options(), run.clean_vehicle_lines())


def cost_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return quality.cost_join_fanout(run.priced(), run.clean_options())


def unmatched_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return quality.unmatched_models(run.priced(), run.raw_lines)


def vehicle_line_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return quality.vehicle_line_fanout(run.costed(), run.raw_lines)


def sales_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with its quarantine reason; the quarantined ones are also written out."""
    checked = quality.sales_validation(tables.read_option_sales(spark, tables_dir))
    layout = jobs.Layout(scratch_folder(spark, "sales-quarantine"))
    replace_table(checked.where(F.col("reason").isNotNull()), layout.quarantine_sales)
    return checked


# Deliveries -----------------------------------------------------------------

def delivery_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.delivery_lag(tables.read_option_sales(spark, tables_dir))


def late_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_extracts(tables.read_option_sales(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.redelivered_files(tables.read_option_sales(spark, tables_dir))


def load_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a raw sales table with each file's latest delivery and return it."""
    kept = deliveries.latest_delivery(tables.read_option_sales(spark, tables_dir))
    layout = jobs.Layout(scratch_folder(spark, "latest-delivery"))
    return replace_table(kept, layout.raw_sales)


# Planning and lookups ---------------------------------------------------------

def option_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected units per option code in the next three months, with three known months as a test."""
    return demand.demand_forecast(tables.read_option_sales(spark, tables_dir))


def refund_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds by sale month and months since the sale, with the share refunded so far."""
    return demand.refund_development(tables.read_option_sales(spark, tables_dir))


def duplicate_cost_rows_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cost row per model and option code, with the number of rows dropped for it."""
    layout = jobs.Layout(scratch_folder(spark, "single-costs"))
    return jobs.publish_single_costs(_run(spark, tables_dir), layout)
