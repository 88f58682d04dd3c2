"""Streaming transcripts of chat-session runs, emitted once a run has expired.

Messages arrive in ``received_at`` order.  A message received more than the
allowed lateness after its own ``ts`` is dropped; every other message counts.
Runs are session windows on ``ts`` with the expiry as the gap, so two
messages exactly ``ttl`` apart stay in one run, as in the batch rule.  The
watermark trails the greatest ``ts`` seen by the allowed lateness; in-order
delivery guarantees that no message kept by the lateness rule is behind it.
Append mode emits each run once, after the watermark passes its end, and the
file sink with a checkpoint makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.history import DEFAULT_TTL, ROLES, message_line
from tidemark.schemas import MESSAGES

DEFAULT_LATENESS_SECONDS = 6 * 3600


def message_stream(spark: SparkSession, source: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def session_runs(stream: DataFrame, ttl: int = DEFAULT_TTL,
                 lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """(session_id, start_ts, end_ts, messages, transcript) per expired run."""
    late = F.unix_micros("received_at") - F.unix_micros("ts") > F.lit(lateness_seconds * 1_000_000)
    kept = (stream.where(~late)
            .withColumn("role", F.lower(F.trim("role")))
            .where(F.col("role").isin(*ROLES)))
    kept = (kept.withWatermark("ts", f"{lateness_seconds} seconds")
            .dropDuplicatesWithinWatermark(["session_id", "seq"]))
    runs = (kept.groupBy("session_id", F.session_window("ts", f"{ttl} seconds"))
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("messages"),
                 F.collect_list(F.struct("ts", "seq", message_line().alias("line"))).alias("_lines")))
    return runs.select("session_id", "start_ts", "end_ts", "messages",
                       F.array_join(F.transform(F.array_sort("_lines"), lambda x: x["line"]), "\n")
                       .alias("transcript"))


def start_run_sink(runs: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (runs.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
