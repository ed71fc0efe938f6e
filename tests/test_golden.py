from decimal import Decimal

from pyspark.sql import functions as F
from optionledger.plans.pipeline import CostingRun
from tests import golden


def _run(spark, **kwargs):
    return CostingRun(*golden.frames(spark), **kwargs)


def _labelled_rows(run):
    labelled = run.labelled().withColumn("profit", F.col("net_sales_price") - F.col("production_cost"))
    return sorted(
        (
            r.vin, r.model, r.model_name, r.brand, r.platform, r.option_code, r.net_quantity,
            r.net_sales_price, r.production_cost, r.profit, r.cost_rule,
        )
        for r in labelled.collect()
    )


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def test_golden_rows(spark):
    got = sorted(_labelled_rows(_run(spark)), key=_key)
    want = sorted(golden.EXPECTED, key=_key)
    assert len(got) == 17
    for g, w in zip(got, want):
        assert g[:7] == w[:7]
        assert [Decimal(v) for v in g[7:10]] == list(w[7:10])
        assert g[10] == w[10]


def test_golden_funnel_and_totals(spark):
    run = _run(spark)
    assert run.deduped().count() == 20
    assert run.clean_sales().count() == 17
    assert run.priced().count() == 16
    curated = run.curated()
    totals = curated.agg(
        F.sum("net_sales_price"), F.sum("production_cost"), F.sum("profit_per_transaction")).first()
    assert [Decimal(v) for v in totals] == [Decimal(8010), Decimal("3794.5"), Decimal("4215.5")]
    rules = {r.cost_rule: r["count"] for r in run.costed().groupBy("cost_rule").count().collect()}
    assert rules == {1: 2, 2: 6, 3: 5, 4: 4}


def test_ratio_is_a_parameter(spark):
    costed = _run(spark, ratio=Decimal("0.5")).costed()
    v07 = costed.where(F.col("vin") == "V07").first()
    assert v07.production_cost == Decimal(100)
