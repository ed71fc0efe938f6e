"""Streaming jobs over a tiny landing folder of three deliveries (rows invented for the test)."""

import datetime as dt
import os
from decimal import Decimal

from optionledger import schemas
from optionledger.streaming import sales as streaming

UTC = dt.timezone.utc


def _row(vin, code, price, source, extract, arrival):
    return (vin, 1, code, "Desc", "L100 Alpha", Decimal(price), source, extract, arrival)


DAY1 = dt.date(2026, 3, 1)
DELIVERIES = [
    # on time, first copy of each line
    [_row("V1", "A1", "10", "f1", DAY1, dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC)),
     _row("V1", "A1", "10", "f1", DAY1, dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC)),
     _row("V2", "B2", "5", "f1", DAY1, dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC))],
    # re-sent five days later: dropped as repeats
    [_row("V1", "A1", "10", "f1", DAY1, dt.datetime(2026, 3, 7, 1, 0, tzinfo=UTC))],
    # the same line again after eleven days: within a week of the re-send, still a repeat; and a late file
    [_row("V1", "A1", "10", "f1", DAY1, dt.datetime(2026, 3, 12, 1, 0, tzinfo=UTC)),
     _row("V3", "C3", "7", "f2", DAY1, dt.datetime(2026, 3, 12, 1, 0, tzinfo=UTC))],
]


def _landing(spark, workdir):
    folder = os.path.join(workdir, "landing")
    for i, rows in enumerate(DELIVERIES):
        path = os.path.join(folder, f"d{i}")
        spark.createDataFrame(rows, schemas.OPTION_SALES).coalesce(1).write.parquet(path)
        arrival = rows[0][-1].timestamp()
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (arrival, arrival))
    return folder + "/d*/*.parquet"


def test_ingest_dedup_alerts_revenue(spark, workdir):
    landing = _landing(spark, workdir)
    run = {"files_per_trigger": 1}
    ingested = streaming.run_ingest(spark, landing, f"{workdir}/raw", f"{workdir}/c1", **run)
    again = streaming.run_ingest(spark, landing, f"{workdir}/raw", f"{workdir}/c1", **run)
    assert ingested.count() == again.count() == 6

    kept = streaming.run_dedup(spark, landing, f"{workdir}/dedup", f"{workdir}/c2", **run)
    assert sorted((r.vin, r.option_code) for r in kept.collect()) == [("V1", "A1"), ("V2", "B2"), ("V3", "C3")]

    alerts = streaming.run_late_file_alerts(spark, landing, f"{workdir}/alerts", f"{workdir}/c3", **run)
    rows = sorted((r.source_file, r.rows, r.hours_late) for r in alerts.collect())
    assert rows == [("f1", 1, 145.0), ("f1", 1, 265.0), ("f2", 1, 265.0)]

    revenue = streaming.run_daily_revenue(spark, landing, f"{workdir}/rev", f"{workdir}/c4", **run).collect()
    assert [(r.extract_date, r.on_time_rows, r.late_rows, r.revenue) for r in revenue] == [
        (DAY1, 4, 2, Decimal("35"))]


def test_running_net(spark, workdir):
    landing = _landing(spark, workdir)
    net = streaming.run_net(spark, landing, f"{workdir}/net", f"{workdir}/c5", files_per_trigger=1)
    got = sorted((r.vin, r.option_code, r.net_quantity, r.net_sales_price) for r in net.collect())
    assert got == [("V1", "A1", 1, Decimal("10")), ("V2", "B2", 1, Decimal("5")), ("V3", "C3", 1, Decimal("7"))]


def test_late_rows_and_ties_across_restarts(spark, workdir):
    """One delivery per run. Rows arriving together in separate files are kept, repeats of them are not."""
    day2, tie = dt.date(2026, 3, 20), dt.datetime(2026, 3, 21, 1, 0, 0, 500, tzinfo=UTC)
    closing = dt.datetime(2026, 3, 29, 1, 0, tzinfo=UTC)
    deliveries = [[_row("V1", "A1", "10", "f1", day2, tie)],
                  [_row("V2", "A1", "4", "f2", day2, tie), _row("V1", "A1", "10", "f2", day2, tie)],
                  [_row("V3", "A1", "1", "f3", day2, closing), _row("V3", "A1", "2", "f3", closing.date(), closing)]]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schemas.OPTION_SALES).coalesce(1).write.parquet(f"{workdir}/landing/d{i}")
        landing = f"{workdir}/landing/d*/*.parquet"
        kept = streaming.run_dedup(spark, landing, f"{workdir}/dedup", f"{workdir}/c1")
        closed = streaming.run_daily_revenue(spark, landing, f"{workdir}/rev", f"{workdir}/c2", finalize=False)
        if i < 2:
            assert closed.count() == 0
    assert sorted((r.vin, r.source_file, r.sales_price) for r in kept.collect()) == [
        ("V1", "f1", 10), ("V2", "f2", 4), ("V3", "f3", 1), ("V3", "f3", 2)]
    assert [tuple(r) for r in closed.collect()] == [(day2, 3, 1, Decimal("24"))]


def test_a_date_is_closed_once(spark, workdir):
    """Figures of a closed date stay while its late rows go on being counted; one delivery per run."""
    day = dt.date(2026, 3, 1)
    arrivals = [dt.datetime(2026, 3, d, 1, 0, tzinfo=UTC) for d in (2, 9, 10, 11)]
    for i, arrival in enumerate(arrivals):
        rows = [_row(f"V{i}", "A1", "10", f"f{i}", day, arrival)]
        spark.createDataFrame(rows, schemas.OPTION_SALES).coalesce(1).write.parquet(f"{workdir}/landing/d{i}")
        found = streaming.run_daily_revenue(
            spark, f"{workdir}/landing/d*/*.parquet", f"{workdir}/rev", f"{workdir}/c", finalize=False)
        assert [tuple(r) for r in found.collect()] == ([(day, 1, i, Decimal("10"))] if i else [])
        closings = spark.read.schema(streaming.CLOSED).parquet(f"{workdir}/rev/closed")
        assert [r.batch for r in closings.collect()] == ([1] if i else [])
