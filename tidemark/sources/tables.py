"""Readers for the landed tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``root`` with its fixed schema.

    The schema is given, never inferred, so a file with a drifted type fails
    at read time instead of changing results downstream.  All times are UTC,
    so the session time zone is pinned to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
