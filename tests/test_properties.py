"""Random inputs against a brute-force version of cleaning and costing, and pipeline invariants.

All rows are generated for the test from small alphabets with nulls, blanks,
sentinel model texts, repeated rows and repeated lookup keys.
"""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from optionledger import schemas
from optionledger.plans.pipeline import CostingRun

VINS = [None, "V1", "V2", "Unknown", "v1 "]
CODES = [None, "A1", "B2", "C3"]
DESCS = [None, "Roof", "Roof ", "Unknown"]
TEXTS = [None, "L100 Alpha", "L100", "    ", "", "Freelander /LR2", "l100 alpha", "L200 Beta", "Free rider"]
PRICES = [None, Decimal("-50"), Decimal("0"), Decimal("12.5"), Decimal("99.99"), Decimal("1000")]
COSTS = [None, "", "0", "7.25", "-3", " 40", "n/a", "1,5"]
MODELS = [None, "L100", "L200", "Unkn", "Unknown"]

sale = st.tuples(st.sampled_from(VINS), st.sampled_from([None, -1, 0, 1, 2]), st.sampled_from(CODES),
                 st.sampled_from(DESCS), st.sampled_from(TEXTS), st.sampled_from(PRICES))
cost_row = st.tuples(st.sampled_from(MODELS), st.sampled_from(CODES), st.sampled_from(DESCS),
                     st.sampled_from(COSTS), st.sampled_from([None, None, None, "x"]))
line_row = st.tuples(st.sampled_from(MODELS), st.sampled_from([None, "North"]), st.sampled_from([None, "P1"]),
                     st.sampled_from([None, "Alpha"]))


def _split(text):
    filled = "Unknown" if text is None else text
    model = filled[:4]
    name = filled[5:]
    return ("Unknown" if model in ("Free", "    ") else model), ("Unknown" if name in ("", "ander /LR2") else name)


def _valid_cost(text):
    import re

    if text is None or text.strip(" ") == "":
        return True, None
    t = text.strip(" ")
    if re.fullmatch(r"-?([0-9]+[.]?[0-9]*|[.][0-9]+)", t):
        return True, Decimal(t)
    return False, None


def brute_force(sales, options, lines, ratio=Decimal("0.45")):
    """Costed and labelled lines by plain Python, as (vin, code, model, name, brand, qty, price, cost)."""
    net = defaultdict(lambda: [None, None])
    for vin, qty, code, desc, text, price in set(sales):
        model, name = _split(text)
        key = ("Unknown" if vin is None else vin, code, "Unknown" if desc is None else desc, model, name)
        if qty is not None:
            net[key][0] = (net[key][0] or 0) + qty
        if price is not None:
            net[key][1] = (net[key][1] or Decimal(0)) + price
    valid = [(m, c, v) for m, c, _, t, over in options for ok, v in [_valid_cost(t)] if ok and over is None]
    per_code = defaultdict(list)
    for m, c, v in valid:
        if c is not None and v is not None and v != 0:
            per_code[c].append(v)
    avg = {c: (sum(vs) / len(vs)).quantize(Decimal("1e-9"), ROUND_HALF_UP) for c, vs in per_code.items()}
    out = []
    for (vin, code, desc, model, name), (qty, price) in net.items():
        if price is None:
            continue
        matches = [v for m, c, v in valid if m is not None and c is not None and m == model and c == code] or [None]
        for exact in matches:
            if price <= 0:
                cost = Decimal(0)
            elif exact is not None:
                cost = exact
            elif code in avg:
                cost = avg[code]
            else:
                cost = (price * ratio).quantize(Decimal("1e-9"), ROUND_HALF_UP)
            brands = [b for code_, b, _, _ in lines if code_ is not None and code_ == model] or [None]
            for brand in brands:
                out.append((vin, code, model, name, "Unknown" if brand is None else brand, qty, price, cost))
    return sorted(out, key=repr)


def _frames(spark, sales, options, lines):
    return (spark.createDataFrame(sales, schemas.RAW_SALES), spark.createDataFrame(options, schemas.OPTION_COSTS),
            spark.createDataFrame(lines, schemas.VEHICLE_LINES))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales=st.lists(sale, min_size=1, max_size=25).map(lambda rows: rows + rows[:3]),
       options=st.lists(cost_row, max_size=10), lines=st.lists(line_row, max_size=5))
def test_costing_matches_brute_force(spark, sales, options, lines):
    run = CostingRun(*_frames(spark, sales, options, lines))
    got = sorted(
        ((r.vin, r.option_code, r.model, r.model_name, r.brand, r.net_quantity, r.net_sales_price, r.production_cost)
         for r in run.curated().collect()), key=repr)
    assert got == brute_force(sales, options, lines)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales=st.lists(sale, min_size=1, max_size=25), options=st.lists(cost_row, max_size=8),
       lines=st.lists(line_row, max_size=4))
def test_invariants(spark, sales, options, lines):
    raw, opts, vls = _frames(spark, sales, options, lines)
    run = CostingRun(raw, opts, vls)
    deduped = run.deduped()
    assert deduped.distinct().count() == deduped.count()
    total = deduped.agg(F.sum("sales_price")).first()[0]
    netted = run.clean_sales().agg(F.sum("net_sales_price")).first()[0]
    assert total == netted
    curated = run.curated()
    assert curated.where(F.col("production_cost").isNull()).count() == 0
    assert curated.where(F.col("profit_per_transaction") + F.col("production_cost")
                         != F.col("net_sales_price")).count() == 0
    again = CostingRun(raw.repartition(5), opts.repartition(3), vls).curated()
    assert again.exceptAll(curated).count() == 0 and curated.exceptAll(again).count() == 0
