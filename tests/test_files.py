"""Landing CSV files, published layers, reruns and the quality gate."""

import datetime as dt
import os

import pytest

from optionledger import schemas
from optionledger.plans import jobs
from optionledger.plans.pipeline import CostingRun
from optionledger.sinks.layers import write_layer
from optionledger.sources.layers import (
    PartitionValueError, register_external_table, scan_data_files, scan_partitioned)
from tests import golden

SALES_HEADER = "VIN,Option_Quantities,Options_Code,Option_Desc,Model_Text,Sales_Price\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


@pytest.mark.parametrize("line", ["V1,1,A1,x,L100 Alpha\n", "V1,1,A1,x,L100 Alpha,1,extra\n",
                                  "V1,1,A1,x,L100 Alpha,abc\n"])
def test_sales_csv_malformed_fails_and_replaces_nothing(spark, workdir, line):
    good = os.path.join(workdir, "good")
    _write(good, "a.csv", SALES_HEADER + "V1,1,A1,x,L100 Alpha,5\n")
    layout = jobs.Layout(os.path.join(workdir, "out"))
    assert jobs.load_raw_sales(spark, good, layout).count() == 1
    bad = os.path.join(workdir, "bad")
    _write(bad, "a.csv", SALES_HEADER + "V2,1,A1,x,L100 Alpha,5\n" + line)
    with pytest.raises(Exception):
        jobs.load_raw_sales(spark, bad, layout)
    kept = spark.read.parquet(layout.raw_sales).collect()
    assert [r.vin for r in kept] == ["V1"]


def test_side_files_and_partition_dates(spark, workdir):
    path = os.path.join(workdir, "layer")
    clean = CostingRun(*golden.frames(spark)).clean_sales()
    write_layer(clean, path, "2025-09-04", ["vin", "option_code"])
    day = os.path.join(path, "run_date=20250904")
    _write(day, "ready.marker", "done")
    _write(day, ".part.crc", "x")
    _write(path, "_SUCCESS", "")
    got = scan_data_files(spark, path, schemas.CLEAN_SALES)
    assert got.count() == 17
    assert {r.run_date for r in got.select("run_date").distinct().collect()} == {dt.date(2025, 9, 4)}
    assert scan_partitioned(spark, path, schemas.CLEAN_SALES, "2025-09-05").count() == 0
    os.makedirs(os.path.join(path, "run_date=20251340"))
    spark.createDataFrame(clean.limit(1).drop("run_date").collect(), clean.drop("run_date").schema).write.parquet(
        os.path.join(path, "run_date=20251340"), mode="append")
    with pytest.raises(PartitionValueError):
        scan_partitioned(spark, path, schemas.CLEAN_SALES, "2025-09-04")


def _golden_run(spark, run_date):
    return CostingRun(*golden.frames(spark), run_date=dt.date.fromisoformat(run_date))


def test_rerun_and_next_day(spark, workdir):
    layout = jobs.Layout(os.path.join(workdir, "out"))
    first = jobs.publish_run(_golden_run(spark, "2026-09-04"), layout).count()
    again = jobs.publish_run(_golden_run(spark, "2026-09-04"), layout).count()
    assert first == again == 17
    jobs.publish_run(_golden_run(spark, "2026-09-05"), layout)
    dates = {(r.layer, r.run_date): r.row_count for r in jobs.layer_dates(spark, layout).collect()}
    assert dates[("curated", dt.date(2026, 9, 4))] == 17
    assert dates[("curated", dt.date(2026, 9, 5))] == 17
    assert ("enriched", dt.date(2026, 9, 4)) not in dates
    assert dates[("clean_sales", dt.date(2026, 9, 5))] == 17
    table = register_external_table(spark, "golden_curated", layout.curated, schemas.CURATED)
    assert table.count() == 34
    assert register_external_table(spark, "golden_curated", layout.curated, schemas.CURATED).count() == 34


def test_layers_are_range_clustered(spark, small_tables, workdir):
    import glob

    import pyarrow.parquet as pq

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        layout = jobs.Layout(os.path.join(workdir, "out"))
        jobs.publish_run(CostingRun.from_tables(spark, small_tables), layout)
    finally:
        spark.conf.set(key, before)
    for folder in (layout.enriched, layout.curated, layout.clean_sales):
        ranges = []
        for name in glob.glob(folder + "/run_date=*/*.parquet"):
            rows = pq.read_table(name, columns=["vin", "option_code"]).to_pylist()
            keys = sorted((r["vin"], r["option_code"] or "") for r in rows)
            if keys:
                ranges.append((keys[0], keys[-1]))
        ranges.sort()
        assert len(ranges) > 1
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
