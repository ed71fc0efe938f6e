"""Batch-by-batch merges give the tables of a full rebuild; re-applying a batch changes nothing."""

import os

from pyspark.sql import functions as F

from optionledger.functions.dates import run_date_literal
from optionledger.plans.pipeline import CostingRun
from optionledger.streaming import sales as streaming
from tests import golden


def _same(a, b):
    cols = sorted(b.columns)
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_merges_equal_rebuild(spark, workdir):
    sales, options, lines = golden.frames(spark)
    run = CostingRun(sales, options, lines)
    landing, root = os.path.join(workdir, "landing"), os.path.join(workdir, "tables")
    options, lines = run.clean_options(), run.clean_vehicle_lines()
    first = sales.where(F.col("vin").isNull() | (F.col("vin") < "V08"))
    second = sales.subtract(first).unionByName(first.limit(2))
    stamp = run_date_literal(run.run_date)
    landed = sales.limit(0)
    for batch in (first, second, second):
        batch.coalesce(1).write.mode("append").parquet(landing)
        streaming.run_incremental(spark, landing, root, os.path.join(workdir, "checkpoint"), options, lines)
        landed = landed.unionByName(batch)
        so_far = CostingRun(landed, *golden.frames(spark)[1:])
        assert _same(streaming.incremental_clean_sales(spark, root).withColumn("run_date", stamp), so_far.clean_sales())
        assert _same(streaming.incremental_curated(spark, root).withColumn("run_date", stamp), so_far.curated())
    assert _same(streaming.incremental_clean_sales(spark, root).withColumn("run_date", stamp), run.clean_sales())
    assert _same(streaming.incremental_curated(spark, root).withColumn("run_date", stamp), run.curated())


def test_state_of_seen_rows_is_kept_on_disk(spark, workdir):
    landing = os.path.join(workdir, "landing")
    golden.frames(spark)[0].coalesce(1).write.parquet(landing)
    streaming.run_net(spark, landing, f"{workdir}/net", f"{workdir}/c1")
    streaming.run_incremental(spark, landing, f"{workdir}/tables", f"{workdir}/c2")
    for checkpoint in ("c1", "c2"):
        with open(f"{workdir}/{checkpoint}/offsets/0") as offsets:
            assert "RocksDBStateStoreProvider" in offsets.read()
