"""Running supplied SQL over the registered panel and cycle tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

DEFAULT_ROW_CAP = 10


class NotAQuery(ValueError):
    """The supplied text is not a single query."""


def guarded(sql: str) -> str:
    """Wrap one query so that Spark's own parser rejects anything else.

    A trailing ';' is removed and a newline goes before the closing
    parenthesis, so a query ending in a comment still parses.  DDL, DML and
    several statements do not parse inside a subquery.  This prevents
    accidents; it is not a sandbox.
    """
    text = re.sub(r";\s*$", "", sql.strip())
    return f"SELECT * FROM (\n{text}\n) q"


#: Quoted text and comments, which stay as they are, or the current date.
TODAY = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\b(current_date|curdate)\b(?:\s*\(\s*\))?""",
                   re.IGNORECASE | re.DOTALL)


def at_date(sql: str, as_of: str) -> str:
    """The SQL text with ``as_of`` in place of the current date."""
    return TODAY.sub(lambda found: f"DATE'{as_of}'" if found[1] else found[0], sql)


def run_query(spark: SparkSession, sql: str, args: dict | None = None, limit: int | None = DEFAULT_ROW_CAP) -> DataFrame:
    """Analyse and return a supplied query with a row cap; refuse anything that is not a query."""
    try:
        df = spark.sql(guarded(sql), args=args)
    except Exception as exc:
        if exc.__class__.__name__ in ("ParseException", "AnalysisException") and "PARSE" in str(exc).upper():
            raise NotAQuery(str(exc)) from exc
        raise
    return df.limit(limit) if limit is not None else df


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
