"""Exact lower quantiles against a brute-force sort, with one group holding a third of the rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from optionledger.operators.quantiles import lower_quantile


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small partitions apart, so a group's counts come from several tasks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def _brute(values, q):
    ordered = sorted(values)
    return ordered[math.ceil(q * len(ordered)) - 1]


@pytest.mark.parametrize("q", [0.5, 0.9, 0.01, 1.0])
def test_matches_sorted_rank(spark, q):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        rows.append(("hot", float(rng.randint(1, 900))))
    for g in range(60):
        for _ in range(rng.randint(1, 100)):
            rows.append((f"g{g}", float(rng.choice([10, 10, 20, 35, rng.randint(1, 50)]))))
    rows.append(("nulls", None))
    rows.append(("nulls", 4.0))
    df = spark.createDataFrame(rows, "grp string, v double").repartition(7)
    got = {r.grp: r.quantile for r in lower_quantile(df, "grp", "v", q).collect()}
    want = {}
    for grp, v in rows:
        want.setdefault(grp, []).append(v)
    want = {g: _brute([v for v in vs if v is not None], q) for g, vs in want.items()}
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_hot_group_with_a_million_values(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(20000).select(F.lit("hot").alias("grp"), (F.col("id") % 5000).cast("double").alias("v"))
        assert lower_quantile(df, "grp", "v").first().quantile == 2499.0
        many = spark.range(1_200_001).select(F.lit("hot").alias("grp"), (F.col("id") / 7).alias("v"))
        assert lower_quantile(many, "grp", "v").first().quantile == 600_000 / 7
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
