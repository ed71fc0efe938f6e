"""Profit and cost reports over curated and costed lines.

All reports are grouped aggregations: Spark sums on the map side first, so a
frequent group (one brand, the 'Unknown' vehicle) costs one row per task in
the shuffle. Money sums stay exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optionledger.functions.money import minus, ratio, zero_sum
from optionledger.schemas import MONEY, MONEY_WORK


def profit_totals(curated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines and exact sales, cost and profit totals, overall or per group."""
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("net_sales_price").alias("total_sales"),
        zero_sum("production_cost").alias("total_cost"),
        zero_sum("profit_per_transaction").alias("total_profit"),
    ]
    if by:
        return curated.groupBy(*by).agg(*aggs)
    return curated.agg(*aggs)


def profit_rollup(curated: DataFrame, first: str, second: str) -> DataFrame:
    """Detail rows per (first, second), subtotals per first, and a grand total."""
    rolled = curated.rollup(first, second).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("net_sales_price").alias("total_sales"),
        zero_sum("production_cost").alias("total_cost"),
        zero_sum("profit_per_transaction").alias("total_profit"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, first).otherwise("all")
    return rolled.select(level.alias("level"), first, second, "lines", "total_sales", "total_cost",
                         "total_profit")


def cost_by_rule(costed: DataFrame) -> DataFrame:
    """Lines, revenue and cost per cost rule, with each rule's share of lines."""
    per_rule = costed.groupBy("cost_rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("net_sales_price").alias("total_sales"),
        zero_sum("production_cost").alias("total_cost"),
    )
    everything = Window.partitionBy()
    return per_rule.select(
        F.col("cost_rule").cast("int"), "lines", "total_sales", "total_cost",
        (F.col("lines") / F.sum("lines").over(everything)).cast("double").alias("share_of_lines"),
    )


def cost_by_label(curated: DataFrame) -> DataFrame:
    """Lines, total and mean production cost per vehicle line label."""
    return curated.groupBy("brand", "platform", "nameplate_display").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum("production_cost").alias("total_cost"),
    ).withColumn("avg_cost", ratio(F.col("total_cost"), F.col("lines")))


def option_margin(curated: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and margin per option code."""
    return curated.groupBy("option_code").agg(
        F.sum("net_quantity").cast("bigint").alias("units"),
        zero_sum("net_sales_price").alias("revenue"),
        zero_sum("production_cost").alias("cost"),
        zero_sum("profit_per_transaction").alias("profit"),
    ).withColumn("margin", ratio(F.col("profit"), F.col("revenue")))


def top_ranked(df: DataFrame, k: int, order: Sequence, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge, so no full sort runs; the rank is numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_profit_options(curated: DataFrame, k: int = 20) -> DataFrame:
    per_code = profit_totals(curated.where(F.col("option_code").isNotNull()), ["option_code"])
    return top_ranked(per_code, k, [F.col("total_profit").desc(), F.col("option_code").asc()],
                      ["option_code", "total_profit", "lines"])


def vehicle_profit(curated: DataFrame) -> DataFrame:
    """Lines, distinct options and exact totals per VIN.

    A vehicle's option codes are collected rather than counted as distinct,
    which would shuffle every line by VIN and code.
    """
    return curated.groupBy("vin").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.size(F.collect_set("option_code")).cast("bigint").alias("options"),
        zero_sum("net_sales_price").alias("total_sales"),
        zero_sum("production_cost").alias("total_cost"),
        zero_sum("profit_per_transaction").alias("total_profit"),
    )


def top_vehicles_by_profit(curated: DataFrame, k: int = 100, unknown: str = "Unknown") -> DataFrame:
    per_vin = vehicle_profit(curated.where(F.col("vin") != unknown))
    return top_ranked(per_vin, k, [F.col("total_profit").desc(), F.col("vin").asc()],
                      ["vin", "total_profit", "total_sales"])


def loss_making_lines(labelled_costed: DataFrame) -> DataFrame:
    """Labelled costed lines whose profit is negative, with the rule behind the cost."""
    with_profit = labelled_costed.withColumn("profit", minus("net_sales_price", "production_cost"))
    return with_profit.where(F.col("profit") < 0).select(
        "vin", "model", "brand", "option_code", "option_desc", "net_quantity", "net_sales_price",
        "production_cost", "profit", "cost_rule",
    )


def uncosted_options(costed: DataFrame, clean_options: DataFrame) -> DataFrame:
    """Option codes with lines costed by the fallback share, and the revenue at stake."""
    fallback = F.col("cost_rule") == 4
    per_code = costed.groupBy("option_code").agg(
        F.count_if(fallback).cast("bigint").alias("fallback_lines"),
        zero_sum(F.when(fallback, F.col("net_sales_price"))).alias("fallback_revenue"),
        zero_sum(F.when(fallback, F.col("production_cost"))).alias("fallback_cost"),
        F.count(F.lit(1)).cast("bigint").alias("all_lines"),
    ).where(F.col("fallback_lines") > 0)
    codes = clean_options.where(F.col("option_code").isNotNull()).select(
        F.col("option_code").alias("_code")).distinct().withColumn("_has", F.lit(True))
    joined = per_code.join(codes, per_code["option_code"] == F.col("_code"), "left")
    return joined.select(
        "option_code", "fallback_lines", "fallback_revenue", "fallback_cost", "all_lines",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_cost_row"),
    )


def suspicious_costs(costed: DataFrame) -> DataFrame:
    """Looked-up costs (rules 2 and 3) that are zero, negative or above the net price."""
    cost = F.col("production_cost")
    looked_up = costed.where(F.col("cost_rule").isin(2, 3))
    issue = (
        F.when(cost == 0, F.lit("zero_cost"))
        .when(cost < 0, F.lit("negative_cost"))
        .when(cost > F.col("net_sales_price"), F.lit("cost_above_price"))
    )
    return looked_up.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "vin", "model", "option_code", "net_sales_price", "production_cost", "cost_rule", "issue"
    )


def cost_rule_mix(costed: DataFrame) -> DataFrame:
    """Lines per model and rule, and the share costed by estimates (rules 3 and 4)."""
    rule = F.col("cost_rule")
    return costed.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        *[F.count_if(rule == n).cast("bigint").alias(f"rule{n}") for n in (1, 2, 3, 4)],
    ).withColumn("estimated_share", ratio(F.col("rule3") + F.col("rule4"), F.col("lines")))


def cost_coverage(costed: DataFrame) -> DataFrame:
    """Per model: revenue of costed lines split by how the cost was set, and the share on known costs.

    ``exact_revenue`` is costed by an exact cost (rule 2), ``average_revenue``
    by the option's average (rule 3), ``fallback_revenue`` by the share of the
    price (rule 4); non-positive lines (rule 1) carry no revenue to cost.
    ``exact_share`` is exact revenue over all positive revenue, as double.
    """
    rule, price = F.col("cost_rule"), F.col("net_sales_price")
    per_model = costed.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        zero_sum(F.when(rule == 2, price)).alias("exact_revenue"),
        zero_sum(F.when(rule == 3, price)).alias("average_revenue"),
        zero_sum(F.when(rule == 4, price)).alias("fallback_revenue"),
    )
    positive = (F.col("exact_revenue").cast(MONEY_WORK) + F.col("average_revenue").cast(MONEY_WORK)
                + F.col("fallback_revenue").cast(MONEY_WORK))
    return per_model.withColumn("exact_share", ratio(F.col("exact_revenue"), positive))


def times_count(money_col, count_col):
    """Exact ``money x count`` for a whole-number count."""
    return (money_col.cast(MONEY_WORK) * count_col.cast("decimal(10,0)")).cast(MONEY)


def row_funnel(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row counts of named stages, one row each."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("stage"), "row_count") for name, df in stages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def revenue_reconciliation(stages: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Exact money sums of named stages and each stage's change from the previous one."""
    parts = [
        df.agg(zero_sum(column).alias("sales_value")).select(
            F.lit(i).alias("_order"), F.lit(name).alias("stage"), "sales_value")
        for i, (name, df, column) in enumerate(stages)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    previous = F.lag("sales_value").over(Window.orderBy("_order"))
    return out.select("stage", "sales_value", minus(F.col("sales_value"), previous).alias("difference"))


__all__ = [
    "profit_totals", "profit_rollup", "cost_by_rule", "cost_by_label", "option_margin",
    "top_profit_options", "vehicle_profit", "top_vehicles_by_profit", "loss_making_lines",
    "uncosted_options", "suspicious_costs", "cost_rule_mix", "cost_coverage", "row_funnel",
    "revenue_reconciliation",
    "times_count",
]
