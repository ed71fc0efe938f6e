"""Exact decimal arithmetic on money columns.

Spark widens decimal(38,9) arithmetic past 38 digits and then drops a
decimal place. Narrowing operands to decimal(28,9) first keeps sums,
differences and ratio products exact before the result is widened back.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from optionledger.schemas import MONEY, MONEY_WORK


def money(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(MONEY)


def minus(left: str | Column, right: str | Column) -> Column:
    """``left - right`` exactly, as decimal(38,9)."""
    lcol = F.col(left) if isinstance(left, str) else left
    rcol = F.col(right) if isinstance(right, str) else right
    return (lcol.cast(MONEY_WORK) - rcol.cast(MONEY_WORK)).cast(MONEY)


def times_ratio(column: str | Column, ratio: Decimal) -> Column:
    """``column x ratio`` rounded half up to nine decimals."""
    col = F.col(column) if isinstance(column, str) else column
    return (col.cast(MONEY_WORK) * F.lit(Decimal(ratio))).cast(MONEY)


def exact_sum(column: str | Column) -> Column:
    """Sum of a money column as decimal(38,9); null only when every value is null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col.cast(MONEY)).cast(MONEY)


def zero_sum(column: str | Column) -> Column:
    """Like :func:`exact_sum` but 0 when nothing was summed."""
    return F.coalesce(exact_sum(column), F.lit(Decimal(0)).cast(MONEY))


def mean_rounded(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to nine decimals."""
    return F.round(total.cast(MONEY) / count.cast("decimal(20,0)"), 9).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """A share as double, null when the denominator is 0 or null."""
    return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )
