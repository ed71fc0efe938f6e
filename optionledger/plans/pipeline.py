"""The costing dataflow as lazily built DataFrames.

``CostingRun`` holds the three raw inputs of one run date and builds each
stage on demand: clean layers, costed lines, enriched and curated rows. No
stage runs an action; callers decide what to compute or publish. A stage is
built once per object, so reports that share stages share plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from optionledger import schemas
from optionledger.functions.dates import as_date, run_date_literal
from optionledger.operators import cleaning, costing, labels
from optionledger.settings import DEFAULT_COST_RATIO, DEFAULT_RUN_DATE
from optionledger.sources import tables


@dataclass
class CostingRun:
    raw_sales: DataFrame
    raw_options: DataFrame
    raw_lines: DataFrame
    run_date: dt.date = field(default_factory=lambda: as_date(DEFAULT_RUN_DATE))
    ratio: Decimal = DEFAULT_COST_RATIO
    # Lines are dealt by VIN once, not by sales key: less is shuffled, but rows do not stay where a sales key is counted.
    by_vehicle: bool = False
    # Lines are in the order of published layers, which broadcast lookups keep.
    in_order: bool = False
    _memo: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    ratio: Decimal = DEFAULT_COST_RATIO, by_vehicle: bool = False,
                    in_order: bool = False) -> "CostingRun":
        sales, options, lines = tables.read_inputs(spark, tables_dir)
        return cls(sales, options, lines, as_date(run_date), Decimal(ratio), by_vehicle, in_order)

    def _once(self, key: str, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_date", run_date_literal(self.run_date))

    # Cleaning -----------------------------------------------------------
    def deduped(self) -> DataFrame:
        dedup = cleaning.dedup_by_vehicle if self.by_vehicle else cleaning.dedup_sales
        return self._once("deduped", lambda: dedup(self.raw_sales))

    def clean_sales(self) -> DataFrame:
        """Clean sales layer rows for the run date."""
        if self.in_order:
            return self.clustered_sales()
        clean = cleaning.sales_by_vehicle if self.by_vehicle else cleaning.clean_sales
        return self._once("clean_sales", lambda: clean(self.raw_sales).select(
            "*", run_date_literal(self.run_date).alias("run_date")))

    def clustered_sales(self) -> DataFrame:
        """Clean sales layer rows in the order in which layers store them, for one shuffle."""
        return self._once("clustered_sales", lambda: cleaning.sales_by_vehicle(self.raw_sales, in_order=True).select(
            "*", run_date_literal(self.run_date).alias("run_date")))

    def clean_options(self) -> DataFrame:
        return self._once("clean_options", lambda: schemas.conform(
            self._dated(cleaning.clean_options(self.raw_options)), schemas.CLEAN_OPTIONS))

    def rejected_options(self) -> DataFrame:
        return cleaning.rejected_options(self.raw_options)

    def clean_vehicle_lines(self) -> DataFrame:
        return self._once("clean_lines", lambda: schemas.conform(
            self._dated(cleaning.clean_vehicle_lines(self.raw_lines)), schemas.CLEAN_VEHICLE_LINES))

    # Lookup sizes: the raw row counts bound every lookup derived from them.
    # Costing ------------------------------------------------------------
    def priced(self) -> DataFrame:
        return costing.priced_lines(self.clean_sales())

    def costed_with_lookups(self) -> DataFrame:
        return self._once("costed_lookups", lambda: costing.costed_with_lookups(
            self.clean_sales(), self.clean_options(), self.ratio))

    def costed(self) -> DataFrame:
        """Priced net lines with production cost and the rule that set it."""
        return self._once("costed", lambda: self.costed_with_lookups().select(
            *costing.LINE_COLUMNS, "production_cost", "cost_rule"))

    def labelled(self) -> DataFrame:
        """Costed lines with vehicle labels, ``cost_rule`` kept."""
        return self._once("labelled", lambda: labels.join_vehicle_lines(
            self.costed(), self.clean_vehicle_lines()))

    def enriched(self) -> DataFrame:
        return self._once("enriched", lambda: labels.enrich(
            self.costed(), self.clean_vehicle_lines(), run_date_literal(self.run_date)))

    def curated(self) -> DataFrame:
        return self._once("curated", lambda: labels.add_profit(self.enriched()))


def production_cost_rules(run: CostingRun) -> DataFrame:
    return run.costed()


def curated_rows(run: CostingRun) -> DataFrame:
    return run.curated()


__all__ = ["CostingRun", "production_cost_rules", "curated_rows"]
