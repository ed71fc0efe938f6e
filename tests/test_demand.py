"""Demand forecast against last month's units, and one cost row per key."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from optionledger import schemas
from optionledger.operators.costing import one_cost_per_key
from optionledger.operators.demand import demand_forecast, monthly_units, refund_development
from optionledger.plans.pipeline import CostingRun
from optionledger.sources.tables import read_option_sales


def _number(day):
    return day.year * 12 + day.month - 1


def test_forecast_beats_repeating_the_last_month(spark, small_tables):
    sales = read_option_sales(spark, small_tables)
    units = {(r.option_code, r.month): r.units for r in monthly_units(sales).collect()}
    last = max(m for _, m in units)
    rows = demand_forecast(sales).collect()
    assert len({(r.option_code, r.month) for r in rows}) == len(rows)
    assert all(r.predicted_units >= 0 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert {(r.option_code, _number(r.month)) for r in held_out} == {
        (c, m) for c, known in units if known <= last - 3 for m in range(last - 2, last + 1)}
    assert {(r.option_code, _number(r.month)) for r in rows if not r.held_out} == {
        (c, m) for c, _ in units for m in range(last + 1, last + 4)}
    error = sum(abs(r.predicted_units - units.get((r.option_code, _number(r.month)), 0)) for r in held_out)
    naive = sum(abs(units.get((r.option_code, last - 3), 0) - units.get((r.option_code, _number(r.month)), 0))
                for r in held_out)
    assert error <= 0.9 * naive
    # Later months are no input of the held-out forecasts.
    early = sales.withColumn("option_quantities", F.when(
        F.col("extract_date") >= dt.date(2026, 10, 1), F.col("option_quantities") * 50).otherwise(
        F.col("option_quantities")))
    again = {(r.option_code, r.month): r.predicted_units for r in demand_forecast(early).where("held_out").collect()}
    assert again == {(r.option_code, r.month): r.predicted_units for r in held_out}


def test_forecast_and_refunds_without_sales(spark):
    sales = spark.createDataFrame([], schemas.OPTION_SALES)
    assert demand_forecast(sales).count() == 0 and refund_development(sales).count() == 0


def test_one_cost_row_per_key_in_any_order(spark, small_tables):
    costs = CostingRun.from_tables(spark, small_tables).clean_options().drop("run_date")
    kept, dropped = one_cost_per_key(costs)
    rows = Counter(tuple(r) for r in costs.collect())
    kept_rows = kept.collect()
    assert Counter(tuple(r[:4]) for r in kept_rows) + Counter(tuple(r) for r in dropped.collect()) == rows
    keys = Counter((r.model, r.option_code) for r in kept_rows if None not in (r.model, r.option_code))
    assert max(keys.values()) == 1 and sum(r.dropped_rows for r in kept_rows) == dropped.count() > 0
    with_cost = {r[:2] for r in rows if r[3] is not None}
    assert all(r.material_cost is not None for r in kept_rows if (r.model, r.option_code) in with_cost)
    reordered = one_cost_per_key(costs.orderBy(F.desc("option_desc")).coalesce(1))[0]
    assert Counter(map(tuple, reordered.collect())) == Counter(map(tuple, kept_rows))
    again, nothing = one_cost_per_key(kept.select(costs.columns))
    assert nothing.isEmpty() and again.count() == len(kept_rows)
