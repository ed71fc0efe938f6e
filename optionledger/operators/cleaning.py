"""Cleaning of the three inputs into the clean layers.

Sales: remove rows repeated in all six sales columns, fill missing text,
split the model text, and net quantity and price per sales key. Options:
validate the cost text, quarantine bad rows and type the rest. Vehicle
lines: fill the platform and display labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionledger import schemas
from optionledger.functions import text
from optionledger.functions.money import exact_sum
from optionledger.functions.validation import cost_reject_reason, cost_value
from optionledger.schemas import NET_KEY, SALES_COLUMNS
from optionledger.session import tasks_for
from optionledger.settings import UNKNOWN


def dedup_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per distinct combination of the six sales columns.

    Landing columns are dropped first, so a re-sent file adds nothing. Spark
    deduplicates with a partial aggregation before the shuffle, so many
    copies of one row collapse on the map side.
    """
    return raw_sales.select(*SALES_COLUMNS).distinct()


def split_model_text(sales: DataFrame, identified: bool = False) -> DataFrame:
    """Fill ``vin``, ``option_desc`` and ``model_text``, then derive ``model`` and ``model_name``.

    The fill happens before the split, so a missing model text gives model
    'Unkn' and name 'wn'; ``option_code`` is never filled. ``identified`` says
    that no VIN is missing: the column then passes as it is, and Spark knows
    that lines dealt by VIN still are.
    """
    filled_text = text.filled("model_text")
    return sales.select(
        F.col("vin") if identified else text.filled("vin").alias("vin"),
        F.col("option_quantities"),
        F.col("option_code"),
        text.filled("option_desc").alias("option_desc"),
        filled_text.alias("model_text"),
        text.model_code(filled_text).alias("model"),
        text.model_name(filled_text).alias("model_name"),
        F.col("sales_price"),
    )


def net_sales(split: DataFrame) -> DataFrame:
    """Net quantity and price per sales key; sums skip nulls.

    Partial sums are taken on the map side, so a frequent key (all missing
    VINs pool into one) reaches the shuffle as one row per task.
    """
    return split.groupBy(*NET_KEY).agg(
        F.sum("option_quantities").cast("bigint").alias("net_quantity"),
        exact_sum("sales_price").alias("net_sales_price"),
    )


def lines_of_keys(raw_sales: DataFrame, keys: DataFrame) -> DataFrame:
    """Raw sales lines, unchanged, whose sales key after filling and splitting is among ``keys``.

    ``keys`` has the columns of the sales key; nulls equal each other.
    """
    filled_text = text.filled("model_text")
    derived = {
        "vin": text.filled("vin"), "option_code": F.col("option_code"), "option_desc": text.filled("option_desc"),
        "model": text.model_code(filled_text), "model_name": text.model_name(filled_text),
    }
    wanted = keys.select(*[F.col(k).alias(f"_{k}") for k in NET_KEY])
    return raw_sales.join(wanted, [derived[k].eqNullSafe(F.col(f"_{k}")) for k in NET_KEY], "left_semi")


def replace_keys(rows: DataFrame, keys: DataFrame, renewed: DataFrame) -> DataFrame:
    """``rows`` with all rows of the sales keys in ``keys`` replaced by the rows of ``renewed``.

    A key may have any number of rows in either; one without renewed rows is gone.
    """
    changed = keys.select(*[F.col(k).alias(f"_{k}") for k in NET_KEY])
    kept = rows.join(changed, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in NET_KEY], "left_anti")
    return kept.unionByName(renewed.select(*rows.columns))


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Clean sales lines: deduplicated, filled, split and netted (no run date)."""
    return net_sales(split_model_text(dedup_sales(raw_sales))).select(
        "vin", "option_code", "option_desc", "model", "model_name", "net_quantity", "net_sales_price"
    )


def _by_vehicle(raw_sales: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
    """Sales lines without a VIN, those with one, and the number of tasks to deal them to."""
    sales = raw_sales.select(*SALES_COLUMNS)
    unknown = text.filled("vin") == F.lit(UNKNOWN)
    return sales.where(unknown), sales.where(~unknown), tasks_for(raw_sales)


def dealt_by_vehicle(raw_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales lines without a VIN, as they are, and the others dealt by it to as many tasks as their size needs.

    Equal lines of the second part are in one task, so grouping them shuffles nothing more.
    """
    unknown, identified, tasks = _by_vehicle(raw_sales)
    return unknown, identified.repartition(tasks, "vin") if tasks else identified.repartition("vin")


def dedup_by_vehicle(raw_sales: DataFrame) -> DataFrame:
    """:func:`dedup_sales` with lines dealt by VIN; those without one are combined before their shuffle."""
    unknown, dealt = dealt_by_vehicle(raw_sales)
    return dedup_sales(unknown).unionByName(dealt.distinct())


def sales_by_vehicle(raw_sales: DataFrame, in_order: bool = False) -> DataFrame:
    """:func:`clean_sales` with a single shuffle of the lines that have a VIN.

    A vehicle has few lines, so dealing them by VIN once serves the
    deduplication and the netting. Lines without one pool into a single VIN of
    any size: they are netted first, combined before each shuffle, and join
    the others as one line per sales key. ``in_order`` deals lines to tasks by
    ranges of VIN and sorts them by VIN and option code, as layers store them.
    """
    unknown, identified, tasks = _by_vehicle(raw_sales)
    # All model texts of a sales key give the same model and name, so any of them stands for the key.
    netted = split_model_text(dedup_sales(unknown)).groupBy(*NET_KEY).agg(
        F.sum("option_quantities").cast("bigint").alias("option_quantities"),
        exact_sum("sales_price").alias("sales_price"), F.min("model_text").alias("model_text"))
    sales = netted.select(*SALES_COLUMNS).unionByName(identified)
    deal = sales.repartitionByRange if in_order else sales.repartition
    dealt = deal(tasks, "vin") if tasks else deal("vin")
    lines = net_sales(split_model_text(dealt.distinct(), identified=True)).select(
        "vin", "option_code", "option_desc", "model", "model_name", "net_quantity", "net_sales_price")
    return lines.sortWithinPartitions("vin", "option_code") if in_order else lines


def option_cost_checks(raw_options: DataFrame) -> DataFrame:
    """Raw option rows with ``reject_reason`` (null for a valid row)."""
    return raw_options.withColumn("reject_reason", cost_reject_reason())


def clean_options(raw_options: DataFrame) -> DataFrame:
    """Valid option cost rows, typed; repeated rows and keys are all kept."""
    valid = option_cost_checks(raw_options).where(F.col("reject_reason").isNull())
    return valid.select(
        "model",
        "option_code",
        text.filled("option_desc").alias("option_desc"),
        cost_value("material_cost").alias("material_cost"),
    )


def rejected_options(raw_options: DataFrame) -> DataFrame:
    """Raw option rows the cleaning rejects, fields unchanged, with the reason."""
    return (
        option_cost_checks(raw_options)
        .where(F.col("reject_reason").isNotNull())
        .select(*schemas.OPTION_COSTS.fieldNames(), F.col("reject_reason").alias("reason"))
    )


def clean_vehicle_lines(raw_lines: DataFrame) -> DataFrame:
    """Vehicle lines with platform and display filled; brand is filled only after joining."""
    return raw_lines.select(
        "nameplate_code",
        "brand",
        F.coalesce("platform", F.lit(UNKNOWN)).alias("platform"),
        F.coalesce("nameplate_display", F.lit(UNKNOWN)).alias("nameplate_display"),
    )
