"""Validation rules for raw fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from optionledger.schemas import MONEY

# A cost text is a number when, after trimming spaces, it is an optional minus
# sign and digits with at most one decimal point. ``\z`` is the very end: ``$``
# would also match before a final line break.
COST_NUMBER_PATTERN = r"\A-?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def cost_text_state(material_cost: str | Column = "material_cost") -> Column:
    """'empty' for null or blank text, 'number' for a valid number, else 'bad'.

    A number with more digits than money can hold is bad.
    """
    col = F.col(material_cost) if isinstance(material_cost, str) else material_cost
    trimmed = F.trim(col)
    return (
        F.when(col.isNull() | (trimmed == ""), F.lit("empty"))
        .when(cost_value(col).isNotNull(), F.lit("number"))
        .otherwise(F.lit("bad"))
    )


def cost_value(material_cost: str | Column = "material_cost") -> Column:
    """The exact decimal of a valid cost text, null for any other."""
    col = F.col(material_cost) if isinstance(material_cost, str) else material_cost
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(COST_NUMBER_PATTERN), trimmed.try_cast(MONEY))


def cost_reject_reason(overflow: str | Column = "overflow",
                       material_cost: str | Column = "material_cost") -> Column:
    """Why the cleaning rejects a raw cost row, or null when it is valid."""
    over = F.col(overflow) if isinstance(overflow, str) else overflow
    return (
        F.when(over.isNotNull(), F.lit("extra_field"))
        .when(cost_text_state(material_cost) == "bad", F.lit("bad_cost"))
    )


def sales_quarantine_reason() -> Column:
    """First reason a raw sales line is unusable, or null when it is usable."""
    return (
        F.when(F.col("vin").isNull(), F.lit("null_vin"))
        .when(F.col("option_code").isNull(), F.lit("null_code"))
        .when(F.col("sales_price").isNull(), F.lit("null_price"))
        .when(F.col("option_quantities").isNull(), F.lit("null_quantity"))
    )
