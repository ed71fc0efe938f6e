"""Joins of large tables with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lists of up to so many ids (8 bytes each) are broadcast; longer ones are joined by shuffle.
BROADCAST_IDS = 2_000_000


def sized(ids: DataFrame) -> DataFrame:
    """``ids``, computed once and counted, so that a join broadcasts them only if they are few enough."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
