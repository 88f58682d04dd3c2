"""Relational database tables over JDBC, read in parallel by date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None) -> None:
    """Write ``df`` to ``table``; each partition writes through its own connection."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, column: str = "date", lower: str = "2000-12-31",
               upper: str = "2026-12-31", partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column``.

    Spark turns the bounds into half-open range predicates, with the first
    range also taking NULLs and values below ``lower`` and the last taking
    values above ``upper``, so no row is lost or read twice at a boundary.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
