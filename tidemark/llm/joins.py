"""Joining a table with a side that is usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def broadcast_if_small(side: DataFrame, row_bytes: Column | int = 16) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows; else leave the join to a shuffle.

    ``row_bytes`` is what a row takes in memory.  The measuring reads the table once.
    """
    size = side.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_BYTES else side
