"""Sketch-based estimates and sampling for very large sales data.

Each estimate is an aggregation with a fixed-size buffer (HyperLogLog++ for
distinct counts, a Greenwald-Khanna summary for quantiles), merged across
tasks, so memory does not grow with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionledger.functions import text
from optionledger.operators.sales import unit_prices


def approx_distinct_vins_by_model(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null VINs per model code."""
    model = text.model_code(text.filled("model_text"))
    return sales.groupBy(model.alias("model")).agg(
        F.approx_count_distinct("vin", rsd).cast("double").alias("approx_vins"))


def approx_price_quantiles(clean_sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of unit price per option code."""
    rows = unit_prices(clean_sales)
    per_code = rows.groupBy("option_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_code.select(
        "option_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_option_codes(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Option codes (null included) holding at least ``min_share`` of all sales lines.

    Counts per code are combined on the map side, so the shuffle carries one
    row per code and task; the total is a single scalar.
    """
    total = sales.count()
    per_code = sales.groupBy("option_code").agg(F.count(F.lit(1)).cast("bigint").alias("approx_lines"))
    return per_code.where(F.col("approx_lines") >= F.lit(min_share * total))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a hash of the row's values, the seed and the number of the copy
    among equal rows. So equal rows are drawn one by one, and the same seed and
    rows give the same sample whatever the partitioning or task order.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    draw = F.xxhash64(F.lit(seed), F.col("_copy"), *[F.col(c) for c in df.columns])
    unit = (F.pmod(draw, F.lit(1 << 30)).cast("double") / float(1 << 30))
    return rows.where(unit < F.lit(fraction)).select(*df.columns)
