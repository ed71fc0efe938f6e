"""Vehicle line labels and profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionledger import schemas
from optionledger.functions.money import minus
from optionledger.settings import UNKNOWN


def join_vehicle_lines(costed: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Add brand, platform and display name by exact model code.

    Every matching vehicle line repeats the row; no match keeps it once.
    Missing or unmatched labels become 'Unknown'.
    """
    lines = clean_lines.select(
        F.col("nameplate_code").alias("_code"), "brand", "platform", "nameplate_display"
    )
    joined = costed.join(lines, costed["model"] == F.col("_code"), "left")
    labelled = {"brand", "platform", "nameplate_display"}
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) if c in labelled else F.col(c)
          for c in joined.columns if c != "_code"]
    )


def enrich(costed: DataFrame, clean_lines: DataFrame,
           run_date: Column | None = None) -> DataFrame:
    """Costed lines with vehicle labels in the enriched layer's column order.

    With ``run_date`` the rows are stamped and typed as the enriched layer.
    """
    labelled = join_vehicle_lines(costed, clean_lines)
    if run_date is None:
        return labelled.select(*[f.name for f in schemas.ENRICHED.fields if f.name != "run_date"])
    return labelled.select(*[
        (run_date if f.name == "run_date" else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in schemas.ENRICHED.fields
    ])


def add_profit(enriched: DataFrame) -> DataFrame:
    """Rows whose price and cost are numbers, with ``profit_per_transaction``."""
    numeric = F.col("net_sales_price").cast("double").isNotNull() & F.col("production_cost").cast("double").isNotNull()
    cols = [c for c in enriched.columns if c != "run_date"]
    tail = ["run_date"] if "run_date" in enriched.columns else []
    return enriched.where(numeric).select(
        *cols, minus("net_sales_price", "production_cost").alias("profit_per_transaction"), *tail
    )
