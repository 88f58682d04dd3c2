"""Positions within a key that are counted in parallel when one key is huge.

A window partitioned by a key alone sends all of that key's rows to one task.
Here the window runs per key and time bucket, and a small table with one row
per key and bucket carries the count over.  Results equal those of a single
window over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def time_bucket(ts: str, seconds: int = BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds)).cast("bigint")


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str, bucket: str = "_bucket") -> DataFrame:
    """``out`` = 1-based position of each row in (keys, order)."""
    wl = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_rn", F.row_number().over(wl))
    sizes = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, bucket, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    joined = local.join(offsets, [*keys, bucket], "left")
    return joined.withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_rn", "_off")
