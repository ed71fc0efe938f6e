"""Sales by calendar month: a demand forecast and the build-up of refunds.

Both work on distinct sales lines, each dated by the first extract that held
it, so a re-sent file neither adds units nor moves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optionledger.functions.money import zero_sum
from optionledger.schemas import MONEY, SALES_COLUMNS
from optionledger.sinks.layers import materialize

# Weight of the newest month in exponential smoothing; the best of them is chosen by a test on known months.
SMOOTHING = (0.1, 0.2, 0.35, 0.5)
HORIZON = 3


def first_dated(sales: DataFrame) -> DataFrame:
    """Distinct sales lines with ``first_date``, the earliest extract date among their copies."""
    return sales.groupBy(*SALES_COLUMNS).agg(F.min("extract_date").alias("first_date"))


def _month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units sold per option code and month (``month``, a running number), returns left out."""
    sold = first_dated(sales).where((F.col("option_quantities") > 0) & F.col("option_code").isNotNull())
    return sold.groupBy("option_code", _month_number("first_date").alias("month")).agg(
        F.sum("option_quantities").alias("units"))


def _smoothed(first: int, last: int, weight: float) -> Column:
    """Exponentially weighted mean of a code's months ``first`` to ``last``; months without sales count as 0."""
    total = sum((1 - weight) ** age for age in range(last - first + 1))
    return F.sum(F.col("units") * F.pow(F.lit(1 - weight), F.lit(last) - F.col("month"))) / F.lit(total)


def _best_weight(units: DataFrame, first: int, last: int, horizon: int) -> float:
    """The weight that would have forecast the ``horizon`` months up to ``last`` best, over all codes."""
    origin = last - horizon
    if origin < first:
        return SMOOTHING[0]
    known = units.where(F.col("month") <= origin).groupBy("option_code").agg(
        *[_smoothed(first, origin, w).alias(f"w{i}") for i, w in enumerate(SMOOTHING)])
    months = F.explode(F.sequence(F.lit(origin + 1), F.lit(last))).alias("month")
    actual = units.where(F.col("month").between(origin + 1, last))
    compared = known.select("*", months).join(actual, ["option_code", "month"], "left")
    errors = compared.agg(*[F.sum(F.abs(F.col(f"w{i}") - F.coalesce("units", F.lit(0)))).alias(f"w{i}")
                            for i in range(len(SMOOTHING))]).first()
    return min(zip(errors, SMOOTHING))[1]


def demand_forecast(sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Expected units per option code in the ``horizon`` months after the last one with sales.

    The last ``horizon`` known months are forecast too, from earlier months
    only (``held_out`` true), so that readers can compare them with what was
    sold. A code's forecast is its exponentially smoothed monthly demand. The
    smoothing weight is learned per forecast, on the months before it.
    """
    # A row per code and month: small, and read several times below.
    units = materialize(monthly_units(sales), "monthly-units")
    span = units.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0
    parts = []
    for held_out, origin in ((True, last - horizon), (False, last)):
        weight = _best_weight(units, first, origin, horizon)
        expected = units.where(F.col("month") <= origin).groupBy("option_code").agg(
            _smoothed(first, max(origin, first), weight).alias("predicted_units"))
        ahead = F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + horizon)))
        parts.append(expected.select("option_code", ahead.alias("number"), "predicted_units").select(
            "option_code", _month_start(F.col("number")).alias("month"), "predicted_units",
            F.lit(held_out).alias("held_out")))
    return parts[0].unionByName(parts[1])


def refund_development(sales: DataFrame) -> DataFrame:
    """How much of each month's sales has been refunded, by months since the sale.

    A sale is a vehicle's option with a positive price and belongs to the month
    of its first such line. Its negative prices are refunds; one dated before
    the sale has a negative ``months_after``. ``refunded_share`` adds up the
    refunds of a sale month so far.
    """
    price = F.col("sales_price")
    lines = first_dated(sales).where(
        F.col("vin").isNotNull() & F.col("option_code").isNotNull() & price.isNotNull())
    # Months of one vehicle's option are few, so the window that finds the sale's month stays small.
    monthly = lines.groupBy("vin", "option_code", _month_number("first_date").alias("month")).agg(
        zero_sum(F.when(price > 0, price)).alias("sold"), zero_sum(F.when(price < 0, -price)).alias("refunded"))
    sale_month = F.min(F.when(F.col("sold") > 0, F.col("month"))).over(Window.partitionBy("vin", "option_code"))
    cohorts = monthly.withColumn("sale", sale_month).where("sale is not null").groupBy(
        "sale", (F.col("month") - F.col("sale")).alias("months_after")).agg(
        zero_sum("sold").alias("sold"), zero_sum("refunded").alias("refunds"))
    of_sale = Window.partitionBy("sale")
    running = of_sale.orderBy("months_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = cohorts.select(
        _month_start(F.col("sale")).alias("sale_month"), F.col("months_after").cast("int"),
        F.sum("sold").over(of_sale).cast(MONEY).alias("sales"), "refunds",
        F.sum("refunds").over(running).alias("_so_far"))
    return totals.where("refunds > 0").select(
        "sale_month", "months_after", "sales", "refunds",
        (F.col("_so_far").cast("double") / F.col("sales").cast("double")).alias("refunded_share"))
