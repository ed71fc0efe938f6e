"""Physical plan shape of the core queries."""

import re

import pytest

from optionledger.plans import queries
from optionledger.plans.jobs import snapshot_diff
from optionledger.plans.pipeline import CostingRun


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_netting_shuffles_twice_with_map_side_combine(spark, small_tables):
    plan = _plan(CostingRun.from_tables(spark, small_tables).clean_sales())
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in plan


@pytest.mark.parametrize("in_order", [False, True])
def test_lines_with_a_vin_are_shuffled_once(spark, small_tables, in_order):
    run = CostingRun.from_tables(spark, small_tables, by_vehicle=True, in_order=in_order)
    plan = _plan(run.clean_sales())
    # The scan of lines with a VIN comes last: above it is only the deal by VIN, as lines without one are netted aside.
    assert plan.count("Exchange") == 3 and "Exchange" not in plan.split("FileScan")[1]
    assert "partial_sum" in plan.split("FileScan")[0]
    expected = CostingRun.from_tables(spark, small_tables).clean_sales()
    assert run.clean_sales().exceptAll(expected).isEmpty() and expected.exceptAll(run.clean_sales()).isEmpty()
    assert run.deduped().count() == CostingRun.from_tables(spark, small_tables).deduped().count()


def test_lookups_are_broadcast(spark, small_tables):
    plan = _plan(CostingRun.from_tables(spark, small_tables).curated())
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(queries.delivery_lag_report(spark, small_tables))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "sales_price" not in schema and "option_desc" not in schema
    assert "source_file" in schema and "ingested_at" in schema


def test_top_k_is_not_a_global_sort(spark, small_tables):
    plan = _plan(queries.top_vehicles_by_profit(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


def test_vehicle_totals_do_not_shuffle_lines_by_option(spark, small_tables):
    exchanges = [line for line in _plan(queries.vehicle_profit(spark, small_tables)).split("FileScan")[0].splitlines()
                 if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3  # two for cleaning and netting, one for the vehicles


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_of_resent_files_are_compared(spark, small_tables):
    plan = _optimized(queries.redelivered_files(spark, small_tables))
    grouped = [part for part in plan.split("Aggregate [")[1:] if {"ingested_at", "vin"} <= set(re.findall("[a-z_]+", part.split("]")[0]))]
    compared = grouped[0]
    assert "LeftSemi" in compared


def test_snapshots_are_compared_without_another_join(spark, small_tables):
    run = CostingRun.from_tables(spark, small_tables, by_vehicle=True)
    assert "FullOuter" not in _optimized(snapshot_diff(run.curated(), run.curated()))


def test_repeated_lines_are_found_where_their_vehicle_is(spark, small_tables):
    for query in (queries.dedup_sales, queries.duplicate_report):
        assert "RepartitionByExpression [vin" in _optimized(query(spark, small_tables))
