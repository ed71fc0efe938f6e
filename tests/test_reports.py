"""Edge semantics of the reports on small curated rows built for the test."""

from decimal import Decimal

from optionledger import schemas
from optionledger.operators import reports

D = Decimal


def _curated(spark, rows):
    # vin, brand, platform, code, qty, price, cost
    full = [
        (vin, "M1", "N", brand, platform, "Disp", code, "Desc", qty, D(price), D(cost), D(price) - D(cost), None)
        for vin, brand, platform, code, qty, price, cost in rows
    ]
    return spark.createDataFrame(full, schemas.CURATED)


ROWS = [
    ("V1", "North", "P1", "B", 1, "10", "4"),
    ("V2", "North", "P2", "A", 1, "10", "4"),
    ("V3", "South", "P1", "C", 0, "0", "0"),
    ("V3", "South", "P1", None, None, "5", "1"),
]


def test_top_k_breaks_ties_by_code(spark):
    top = reports.top_profit_options(_curated(spark, ROWS), k=2).collect()
    assert [(r["rank"], r.option_code) for r in top] == [(1, "A"), (2, "B")]


def test_margin_is_null_without_revenue(spark):
    margins = {r.option_code: r.margin for r in reports.option_margin(_curated(spark, ROWS)).collect()}
    assert margins["C"] is None and margins["A"] == 0.6 and margins[None] == 0.8


def test_rollup_levels(spark):
    rows = reports.profit_rollup(_curated(spark, ROWS), "brand", "platform").collect()
    levels = sorted((r.level, r.brand, r.platform, r.lines) for r in rows)
    assert levels == [
        ("all", None, None, 4),
        ("brand", "North", None, 2), ("brand", "South", None, 2),
        ("detail", "North", "P1", 1), ("detail", "North", "P2", 1), ("detail", "South", "P1", 2),
    ]


def test_totals_on_empty_input_are_zero(spark):
    row = reports.profit_totals(_curated(spark, ROWS).limit(0)).first()
    assert row.lines == 0 and row.total_sales == 0 and row.total_profit == 0
