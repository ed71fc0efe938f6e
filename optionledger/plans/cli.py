"""Command line entry point of the daily costing run.

    python -m optionledger.plans.cli --sales /landing/sales --costs /landing/costs \\
        --lines /landing/lines --output /warehouse/costing --run-date 2026-09-04

Exits with status 0 after publishing, 1 when a read fails or the quality gate
stops the run (nothing after the failing step is published).
"""

from __future__ import annotations

import argparse
import sys
from decimal import Decimal

from optionledger.operators.audits import QualityGateError
from optionledger.plans.jobs import daily_costing_run
from optionledger.session import build_session
from optionledger.settings import DEFAULT_COST_RATIO


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Daily option costing run")
    parser.add_argument("--sales", required=True, help="landing folder of the sales CSV files")
    parser.add_argument("--costs", required=True, help="landing folder of the option cost CSV files")
    parser.add_argument("--lines", required=True, help="landing folder of the vehicle line CSV files")
    parser.add_argument("--output", required=True, help="output root of the published layers")
    parser.add_argument("--run-date", required=True, help="business date of the run, YYYY-MM-DD")
    parser.add_argument("--ratio", default=str(DEFAULT_COST_RATIO), help="fallback share of the net price")
    parser.add_argument("--table", default=None, help="catalog name to register the curated history under")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"optionledger-daily-{args.run_date}")
    try:
        rows = daily_costing_run(spark, args.sales, args.costs, args.lines, args.output, args.run_date,
                                 Decimal(args.ratio), args.table).count()
    except QualityGateError as exc:
        print(f"quality gate failed: {exc}", file=sys.stderr)
        return 1
    except Exception as exc:
        print(f"run failed: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    print(f"published {rows} curated rows for {args.run_date}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
