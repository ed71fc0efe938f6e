"""Production cost of each priced net sales line by four ordered rules.

1. A net price of zero or less costs 0.
2. Otherwise the exact cost of the line's model and option code, zero included.
3. Otherwise the average non-zero cost of the option code across models.
4. Otherwise a fixed share (45%) of the net price.

Cost never scales with quantity. Lookup rows are not deduplicated: a line
that matches k cost rows appears k times.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionledger.functions.money import mean_rounded, minus, times_ratio, zero_sum
from optionledger.settings import DEFAULT_COST_RATIO

LINE_COLUMNS = ["vin", "option_code", "option_desc", "model", "model_name", "net_quantity", "net_sales_price"]


def priced_lines(clean_sales: DataFrame) -> DataFrame:
    """Net lines with a net price; zero and negative prices stay."""
    return clean_sales.where(F.col("net_sales_price").isNotNull())


def average_cost(clean_options: DataFrame) -> DataFrame:
    """Mean of the non-null, non-zero costs per option code, across models.

    Repeated rows count every time and negative costs count; the mean is
    rounded half up to nine decimals. Codes with only zero or null costs,
    and the null code, get no row.
    """
    usable = clean_options.where(
        F.col("option_code").isNotNull() & F.col("material_cost").isNotNull() & (F.col("material_cost") != 0)
    )
    return usable.groupBy("option_code").agg(
        F.sum("material_cost").alias("_total"), F.count("material_cost").alias("cost_rows")
    ).select(
        "option_code",
        mean_rounded(F.col("_total"), F.col("cost_rows")).alias("avg_material_cost"),
        "cost_rows",
    )


def one_cost_per_key(clean_options: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cost rows with one per model and option code, and the rows left out for it.

    A row with a cost is kept rather than one without. Of several costs the
    highest stays, so that profit is not overstated; equal costs are told apart
    by their description, so the order of the rows never matters. Rows without
    a model or code match no sale and all stay. Kept rows get ``dropped_rows``.
    """
    columns = ["model", "option_code", "option_desc", "material_cost"]
    rows = clean_options.select(*columns)
    has_key = F.col("model").isNotNull() & F.col("option_code").isNotNull()
    keyed = rows.where(has_key)
    best = F.max(F.struct(F.col("material_cost").isNotNull(), "material_cost", "option_desc")).alias("best")
    kept = keyed.groupBy("model", "option_code").agg(best, (F.count(F.lit(1)) - 1).alias("dropped_rows")).select(
        "model", "option_code", "best.option_desc", "best.material_cost", "dropped_rows")
    dropped = keyed.exceptAll(kept.select(*columns))
    return kept.unionByName(rows.where(~has_key).withColumn("dropped_rows", F.lit(0).cast("long"))), dropped


def cost_lookup_columns(lines: DataFrame, clean_options: DataFrame) -> DataFrame:
    """Lines with ``material_cost`` (one row per matching cost row) and ``avg_material_cost``.

    Spark picks the join strategy from the lookups' sizes.
    """
    exact = clean_options.select("model", "option_code", "material_cost")
    averages = average_cost(clean_options).select("option_code", "avg_material_cost")
    with_exact = lines.join(exact, ["model", "option_code"], "left")
    return with_exact.join(averages, ["option_code"], "left")


def rule_number() -> Column:
    price = F.col("net_sales_price")
    return (
        F.when(price <= 0, F.lit(1))
        .when(F.col("material_cost").isNotNull(), F.lit(2))
        .when(F.col("avg_material_cost").isNotNull(), F.lit(3))
        .otherwise(F.lit(4))
        .cast("int")
    )


def rule_cost(ratio: Decimal = DEFAULT_COST_RATIO) -> Column:
    price = F.col("net_sales_price")
    return (
        F.when(price <= 0, F.lit(Decimal(0)).cast("decimal(38,9)"))
        .when(F.col("material_cost").isNotNull(), F.col("material_cost"))
        .when(F.col("avg_material_cost").isNotNull(), F.col("avg_material_cost"))
        .otherwise(times_ratio(price, ratio))
        .cast("decimal(38,9)")
    )


def costed_with_lookups(clean_sales: DataFrame, clean_options: DataFrame,
                        ratio: Decimal = DEFAULT_COST_RATIO) -> DataFrame:
    """Priced lines with lookups, ``production_cost`` and ``cost_rule`` (for audits)."""
    joined = cost_lookup_columns(priced_lines(clean_sales), clean_options)
    return joined.select("*", rule_cost(ratio).alias("production_cost"), rule_number().alias("cost_rule"))


def production_cost(clean_sales: DataFrame, clean_options: DataFrame,
                    ratio: Decimal = DEFAULT_COST_RATIO) -> DataFrame:
    """Priced net lines with ``production_cost`` and the ``cost_rule`` that set it."""
    return costed_with_lookups(clean_sales, clean_options, ratio).select(
        *LINE_COLUMNS, "production_cost", "cost_rule"
    )


def estimate_errors(costed: DataFrame, clean_options: DataFrame, ratio: Decimal = DEFAULT_COST_RATIO) -> DataFrame:
    """Both estimating rules applied to lines whose exact cost is known and positive, per option code and rule.

    The average (rule 3) is taken over other models' non-zero costs only, as if
    the line's own model had none; a code that no other model has gets no such
    estimate. ``absolute_error`` sums the lines' misses, whichever way they go.
    """
    usable = clean_options.where(F.col("option_code").isNotNull() & (F.col("material_cost") != 0))
    per_model = usable.groupBy("option_code", "model").agg(
        F.sum("material_cost").alias("_own"), F.count(F.lit(1)).alias("_own_rows"))
    per_code = per_model.groupBy("option_code").agg(
        F.sum("_own").alias("_all"), F.sum("_own_rows").alias("_all_rows"))
    other_rows = F.col("_all_rows") - F.col("_own_rows")
    others = per_model.join(per_code, "option_code").where(other_rows > 0).select(
        "model", "option_code", mean_rounded(minus("_all", "_own"), other_rows).alias("_average"))
    known = costed.where((F.col("cost_rule") == 2) & (F.col("production_cost") > 0)) \
        .select("model", "option_code", "net_sales_price", "production_cost")
    estimates = F.array(
        F.struct(F.lit(3).alias("cost_rule"), F.col("_average").alias("estimate")),
        F.struct(F.lit(4).alias("cost_rule"), times_ratio("net_sales_price", ratio).alias("estimate")))
    estimated = known.join(others, ["model", "option_code"], "left").select(
        "option_code", "production_cost", F.inline(estimates)).where("estimate is not null")
    return estimated.groupBy("option_code", "cost_rule").agg(
        F.count(F.lit(1)).alias("lines"), zero_sum("production_cost").alias("known_cost"),
        zero_sum("estimate").alias("estimated_cost"),
        zero_sum(F.abs(minus("production_cost", "estimate"))).alias("absolute_error"))
