"""Cost texts, the gate on wrong costs, samples of equal rows, held-out pairs and reruns without rows."""

from decimal import Decimal

import pytest

from optionledger.functions.validation import cost_text_state, cost_value
from optionledger.operators import estimates
from optionledger.plans import queries
from optionledger.sinks.layers import write_layer


def test_cost_texts(spark):
    texts = {"30": "number", " -1.50 ": "number", "30\n": "bad", "1,5": "bad", "9" * 40: "bad", "": "empty", None: "empty"}
    rows = spark.createDataFrame([(t,) for t in texts], "material_cost string")
    found = rows.select("material_cost", cost_text_state().alias("state"), cost_value().alias("value")).collect()
    assert {r.material_cost: r.state for r in found} == texts
    assert {r.value for r in found} == {Decimal(30), Decimal("-1.5"), None}


def test_equal_rows_are_sampled_one_by_one(spark):
    rows = spark.createDataFrame([("same", None)] * 2000, "a string, b int")
    assert 850 < estimates.bernoulli_sample(rows, 0.5, 3).count() < 1150


def test_a_rerun_without_rows_empties_its_date_only(spark, workdir):
    rows = spark.range(5)
    for date in ("2026-01-01", "2026-01-02"):
        write_layer(rows, f"{workdir}/layer", date, ["id"], keep_history=True)
    write_layer(rows.limit(0), f"{workdir}/layer", "2026-01-02", ["id"], keep_history=True)
    assert spark.read.parquet(f"{workdir}/layer").select("run_date").distinct().count() == 1


def test_rows_of_a_layer_are_computed_once(spark, workdir):
    seen = spark.sparkContext.accumulator(0)

    def row(i):
        seen.add(1)
        return (i,)

    rows = spark.createDataFrame(spark.sparkContext.parallelize(range(100), 4).map(row), "a int")
    write_layer(rows, f"{workdir}/layer", "2026-09-03", [], keep_history=True)
    assert seen.value == 100


def test_schema_report_sees_a_missing_column(spark, small_tables, workdir):
    for name in ("option_sales", "option_costs", "vehicle_lines"):
        table = spark.read.parquet(f"{small_tables}/{name}.parquet")
        table.drop("platform").write.parquet(f"{workdir}/{name}.parquet")
    report = queries.schema_report(spark, workdir).where("column_name = 'platform'").collect()
    assert [r.present for r in report] == [False]
