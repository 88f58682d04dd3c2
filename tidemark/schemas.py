"""Table schemas and the fixed column lists of the three core panels."""

from __future__ import annotations

from pyspark.sql import types as T

# The three core panels and their tickers, in the column order of the stored
# wide tables (create_tables order).  Wide columns are the lower-cased tickers.
CORE_PANELS = {
    "economic_indicators": ["UNRATE", "PAYEMS", "ICSA", "CIVPART", "INDPRO"],
    "yield_curve_prices": ["DGS1MO", "DGS3MO", "DGS6MO", "DGS1", "DGS2", "DGS3", "DGS5", "DGS7", "DGS10",
                           "DGS20", "DGS30"],
    "production_data": ["SAUNGDPMOMBD", "ARENGDPMOMBD", "IRNNGDPMOMBD", "SAUNXGO", "QATNGDPMOMBD",
                        "KAZNGDPMOMBD", "IRQNXGO", "IRNNXGO", "KWTNGDPMOMBD", "IPN213111S", "PCU213111213111",
                        "DPCCRV1Q225SBEA"],
}

CORE_TICKERS = [t for tickers in CORE_PANELS.values() for t in tickers]

# Default window of a full history fetch.
HISTORY_START = "2000-12-31"
DEFAULT_AS_OF = "2026-06-30"

OBSERVATIONS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FETCH_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("panel", T.StringType()),
    T.StructField("series_ids", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])

SERIES_CATALOG = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("panel", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("seasonal_adjustment", T.StringType()),
    T.StructField("observation_start", T.DateType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

BUSINESS_CYCLES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("peak_month", T.DateType()),
    T.StructField("trough_month", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("phase", T.StringType()),
])

EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("sql_query", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("created_at", T.TimestampType()),
])

QUESTIONS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("question", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

MESSAGES = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

WORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

TABLE_SCHEMAS = {
    "observations": OBSERVATIONS,
    "fetch_batches": FETCH_BATCHES,
    "series_catalog": SERIES_CATALOG,
    "business_cycles": BUSINESS_CYCLES,
    "examples": EXAMPLES,
    "questions": QUESTIONS,
    "messages": MESSAGES,
    "word_vectors": WORD_VECTORS,
}

# Long daily panel as the preparation chain produces it.
PANEL_LONG = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])


def wide_schema(panel: str) -> T.StructType:
    """Schema of a core panel's stored wide table: date, then one DOUBLE per ticker."""
    return T.StructType([T.StructField("date", T.DateType())]
                        + [T.StructField(t.lower(), T.DoubleType()) for t in CORE_PANELS[panel]])
