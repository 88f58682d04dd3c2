"""Header-less comma-separated staging files of wide panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import STAGING_TIMESTAMP_FORMAT, format_date


def write_csv(panel: DataFrame, path: str, time: str = "date") -> None:
    """Write a wide panel as header-less CSV: timestamp-formatted date first, then the value columns.

    NULL is an empty field; doubles are written in their shortest round-trip
    form, so they read back bit for bit.
    """
    cols = [c for c in panel.columns if c != time]
    out = panel.select(format_date(time).alias(time), *cols)
    (out.write.mode("overwrite").option("header", "false").option("nullValue", "")
     .option("emptyValue", "").csv(path))


def file_schema(file_columns: list[str], target: T.StructType, time: str = "date") -> T.StructType:
    """Schema of the staging file in file order; the date field is read as a timestamp."""
    by_name = {f.name.lower(): f for f in target.fields}
    fields = []
    for name in file_columns:
        f = by_name.get(name.lower())
        if f is None:
            raise ValueError(f"file column {name!r} is not in the target table")
        dtype = T.TimestampType() if f.name == time else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def load_csv(spark: SparkSession, path: str, file_columns: list[str], target: T.StructType,
             time: str = "date") -> DataFrame:
    """Read staging CSV with an explicit schema, binding each field to the target column of the same name.

    Any malformed line (wrong field count, unparseable field) fails the read.
    """
    schema = file_schema(file_columns, target, time)
    raw = (spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST")
           .option("timestampFormat", STAGING_TIMESTAMP_FORMAT).option("nullValue", "")
           .option("enforceSchema", "true").csv(path))
    return raw.select(*[(F.to_date(F.col(f.name)) if f.name == time else F.col(f.name)).cast(f.dataType).alias(f.name)
                        for f in target.fields])


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """(date_text, fields) of every line of a staging folder."""
    lines = spark.read.text(path)
    return lines.select(F.split("value", ",", -1).alias("f")).select(
        F.col("f")[0].alias("date_text"), F.size("f").cast("int").alias("fields"))
