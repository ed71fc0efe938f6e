"""Text rules of the sales cleaning: fills and the model text split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from optionledger.settings import UNKNOWN

# Model codes that mean "no model": a free-of-charge placeholder and a blank code.
MODEL_SENTINELS = ("Free", "    ")
# Model names that mean "no name": empty text and the tail of a mis-keyed model text.
NAME_SENTINELS = ("", "ander /LR2")


def filled(column: str | Column, value: str = UNKNOWN) -> Column:
    """Null becomes ``value``; other text is kept as it is."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col, F.lit(value))


def raw_model_code(text: str | Column) -> Column:
    """Characters 1-4 of the model text (code points, nothing trimmed)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.substring(col, 1, 4)


def raw_model_name(text: str | Column) -> Column:
    """Characters 6 onward of the model text, or '' when it is shorter."""
    col = F.col(text) if isinstance(text, str) else text
    return F.substr(col, F.lit(6))


def model_code(filled_text: str | Column) -> Column:
    """Model code of a filled model text, with sentinel codes mapped to Unknown."""
    code = raw_model_code(filled_text)
    return F.when(code.isin(*MODEL_SENTINELS), F.lit(UNKNOWN)).otherwise(code)


def model_name(filled_text: str | Column) -> Column:
    """Model name of a filled model text, with sentinel names mapped to Unknown."""
    name = raw_model_name(filled_text)
    return F.when(name.isin(*NAME_SENTINELS), F.lit(UNKNOWN)).otherwise(name)
