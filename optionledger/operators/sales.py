"""Analyses of net sales lines: reversals, refunds, vehicles and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionledger.functions import text
from optionledger.functions.money import exact_sum, minus, zero_sum
from optionledger.functions.money import ratio as share
from optionledger.operators import costing, labels
from optionledger.operators.cleaning import split_model_text
from optionledger.operators.quantiles import lower_quantile
from optionledger.schemas import NET_KEY, SALES_COLUMNS
from optionledger.settings import DEFAULT_COST_RATIO, UNKNOWN


def reversal_summary(clean_sales: DataFrame) -> DataFrame:
    """Per option code: net lines, fully reversed, non-positive and over-refunded ones."""
    qty, price = F.col("net_quantity"), F.col("net_sales_price")
    return clean_sales.groupBy("option_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if((qty == 0) & (price == 0)).cast("bigint").alias("zero_net"),
        F.count_if(qty <= 0).cast("bigint").alias("non_positive_quantity"),
        F.count_if(price < 0).cast("bigint").alias("negative_price"),
        zero_sum(F.when(price < 0, -price)).alias("refund_excess"),
    )


def over_refunds(deduped: DataFrame) -> DataFrame:
    """Net lines refunded beyond what was paid, with the raw lines behind them.

    The netting is recomputed with two extra counts in the same aggregation,
    so no join back to the raw lines is needed.
    """
    split = split_model_text(deduped)
    netted = split.groupBy(*NET_KEY).agg(
        F.sum("option_quantities").cast("bigint").alias("net_quantity"),
        exact_sum("sales_price").alias("net_sales_price"),
        F.count(F.lit(1)).cast("bigint").alias("raw_lines"),
        F.count_if(F.col("sales_price") < 0).cast("bigint").alias("negative_raw_lines"),
    )
    return netted.where(F.col("net_sales_price") < 0)


def bought_lines(clean_sales: DataFrame) -> DataFrame:
    """Net lines of identified vehicles with a code and a positive quantity."""
    return clean_sales.where(
        (F.col("vin") != UNKNOWN) & F.col("option_code").isNotNull() & (F.col("net_quantity") > 0)
    )


def option_attach_rate(clean_sales: DataFrame) -> DataFrame:
    """Share of each model's vehicles that bought each option."""
    rows = bought_lines(clean_sales)
    per_option = rows.groupBy("model", "option_code").agg(
        F.count_distinct("vin").cast("bigint").alias("vehicles"))
    per_model = rows.groupBy("model").agg(F.count_distinct("vin").cast("bigint").alias("model_vehicles"))
    # Both sides come from the sales lines; adaptive execution measures the
    # per-model side at run time and broadcasts it only if it is small.
    joined = per_option.join(per_model, "model")
    return joined.select(
        "model", "option_code", "vehicles", "model_vehicles",
        (F.col("vehicles") / F.col("model_vehicles")).cast("double").alias("attach_rate"),
    )


def options_per_vehicle(clean_sales: DataFrame) -> DataFrame:
    """How many vehicles bought 0, 1, 2, ... distinct options."""
    bought = F.when(F.col("option_code").isNotNull() & (F.col("net_quantity") > 0), F.col("option_code"))
    per_vin = clean_sales.where(F.col("vin") != UNKNOWN).groupBy("vin").agg(
        F.count_distinct(bought).cast("bigint").alias("options"))
    return per_vin.groupBy("options").agg(F.count(F.lit(1)).cast("bigint").alias("vehicles"))


def vin_model_conflicts(clean_sales: DataFrame) -> DataFrame:
    """Vehicles whose net lines carry two or more model codes.

    The distinct (vin, model) pairs are formed first, so the per-vehicle list
    holds at most one entry per model code.
    """
    pairs = clean_sales.where(F.col("vin") != UNKNOWN).groupBy("vin", "model").agg(
        F.count(F.lit(1)).alias("_lines"))
    per_vin = pairs.groupBy("vin").agg(
        F.array_sort(F.collect_list("model")).alias("models"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )
    return per_vin.where(F.size("models") >= 2)


def revenue_by_extract_month(sales: DataFrame) -> DataFrame:
    """Gross, refunded and net raw value per first-extract month and model text code."""
    first = sales.groupBy(
        "vin", "option_quantities", "option_code", "option_desc", "model_text", "sales_price"
    ).agg(F.min("extract_date").alias("_first"))
    price = F.col("sales_price")
    return first.groupBy(
        F.trunc("_first", "month").alias("month"), text.raw_model_code("model_text").alias("model")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum(F.when(price > 0, price)).alias("gross"),
        zero_sum(F.when(price < 0, price)).alias("refunds"),
    ).withColumn("net", (F.col("gross").cast("decimal(28,9)") + F.col("refunds").cast("decimal(28,9)")).cast(
        "decimal(38,9)"))


def unit_prices(clean_sales: DataFrame) -> DataFrame:
    """Bought, positively priced net lines with ``unit_price`` as double."""
    rows = clean_sales.where(
        (F.col("net_quantity") > 0) & (F.col("net_sales_price") > 0) & F.col("option_code").isNotNull()
    )
    return rows.withColumn("unit_price", F.col("net_sales_price").cast("double") / F.col("net_quantity"))


def price_outliers(clean_sales: DataFrame, factor: float = 20.0) -> DataFrame:
    """Net lines whose unit price exceeds ``factor`` times the option's lower median.

    The lower median is the smallest unit price with at least half the
    option's lines at or below it, found exactly without gathering an
    option's prices in one task (:func:`optionledger.operators.quantiles.lower_quantile`).
    """
    rows = unit_prices(clean_sales)
    medians = lower_quantile(rows, "option_code", "unit_price", 0.5, "code_median")
    joined = rows.join(medians, "option_code")
    return joined.where(F.col("unit_price") > F.lit(factor) * F.col("code_median")).select(
        "vin", "option_code", "option_desc", "model", "model_name", "net_quantity", "net_sales_price",
        "unit_price", "code_median",
    )


def dated_lines(raw_sales: DataFrame, clean_options: DataFrame, clean_lines: DataFrame, ratio=None) -> DataFrame:
    """Costed and labelled net lines with ``first_extract``, the earliest extract date of the raw rows behind each.

    The date rides along the deduplication (earliest copy) and the netting
    (earliest row) as one more aggregate, so the lines are costed and labelled
    exactly as curated rows, fan-out included.
    """
    deduped = raw_sales.groupBy(*SALES_COLUMNS).agg(F.min("extract_date").alias("_first"))
    filled_text = text.filled("model_text")
    split = deduped.select(
        text.filled("vin").alias("vin"), "option_quantities", "option_code",
        text.filled("option_desc").alias("option_desc"), text.model_code(filled_text).alias("model"),
        text.model_name(filled_text).alias("model_name"), "sales_price", "_first")
    netted = split.groupBy(*NET_KEY).agg(
        F.sum("option_quantities").cast("bigint").alias("net_quantity"),
        exact_sum("sales_price").alias("net_sales_price"),
        F.min("_first").alias("first_extract"))
    looked_up = costing.costed_with_lookups(netted, clean_options, ratio or DEFAULT_COST_RATIO)
    return labels.join_vehicle_lines(looked_up, clean_lines)


def margin_by_extract_month(dated: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin per option code and month of first extract, from :func:`dated_lines`."""
    profit = minus("net_sales_price", "production_cost")
    per_month = dated.groupBy(F.trunc("first_extract", "month").alias("month"), "option_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("net_sales_price").alias("revenue"),
        zero_sum("production_cost").alias("cost"),
        zero_sum(profit).alias("profit"),
    )
    return per_month.withColumn("margin", share(F.col("profit"), F.col("revenue")))


def profit_bridge(dated: DataFrame, second_period: dt.date) -> DataFrame:
    """Why each option's profit changed between the lines dated before ``second_period`` and those from then on.

    With units sold in both periods, the change splits into more or fewer
    units at the old profit per unit (volume), a new price per unit (price)
    and a new cost per unit (cost). An option without units in one of them
    joined or left the range, so all of its change is ``range_effect``.
    """
    in_second = F.col("first_extract") >= F.lit(second_period)
    sums = []
    for period, chosen in ((1, ~in_second), (2, in_second)):
        units = F.coalesce(F.sum(F.when(chosen, F.col("net_quantity"))), F.lit(0))
        sums += [units.alias(f"u{period}"), zero_sum(F.when(chosen, F.col("net_sales_price"))).alias(f"r{period}"),
                 zero_sum(F.when(chosen, F.col("production_cost"))).alias(f"k{period}")]
    per_code = dated.groupBy("option_code").agg(*sums).select(
        "*", minus("r1", "k1").alias("profit_1"), minus("r2", "k2").alias("profit_2"))
    u1, r1, k1, u2, r2, k2, profit_1 = (F.col(c).cast("double") for c in ("u1", "r1", "k1", "u2", "r2", "k2", "profit_1"))
    in_both = (F.col("u1") > 0) & (F.col("u2") > 0)

    def effect(value: Column, applies: Column, name: str) -> Column:
        return F.when(applies, F.round(value, 6)).otherwise(F.lit(0.0)).alias(name)

    return per_code.select(
        "option_code", "profit_1", "profit_2",
        effect((u2 - u1) * profit_1 / u1, in_both, "volume_effect"),
        effect(r2 - u2 * r1 / u1, in_both, "price_effect"),
        effect(u2 * k1 / u1 - k2, in_both, "cost_effect"),
        effect(minus("profit_2", "profit_1").cast("double"), ~in_both, "range_effect"))
