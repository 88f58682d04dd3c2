"""Chat history kept per session with an expiry that every write renews.

A session holds its messages while no gap between consecutive writes
exceeds ``ttl``; a longer gap expires everything before it.  Reads do not
renew.  So the messages a question sees are the latest *run* of messages
(split at gaps longer than ``ttl``) up to the moment it is asked, provided
the session had a write within ``ttl`` of that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequences import running_count, time_bucket

ROLES = ("human", "ai", "system")
ROLE_PREFIX = {"human": "Human: ", "ai": "AI: ", "system": "System: "}
DEFAULT_TTL = 600
MESSAGE_COLUMNS = ["session_id", "seq", "ts", "role", "text", "received_at"]


def split_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean messages, quarantined rows with a reason).

    Repeated (session_id, seq) rows are exact copies and count once; the role
    is trimmed and lower-cased and must be human, ai or system.
    """
    once = raw.dropDuplicates(["session_id", "seq"])
    role = F.lower(F.trim("role"))
    tagged = once.withColumn("role", role).withColumn(
        "reason", F.when(F.col("role").isNull(), F.lit("missing role"))
        .when(~F.col("role").isin(*ROLES), F.lit("unknown role")))
    good = tagged.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason")
    return good, bad


def clean_messages(raw: DataFrame) -> DataFrame:
    return split_messages(raw)[0]


def _micros(c: str) -> F.Column:
    return F.unix_micros(F.col(c))


def mark_runs(events: DataFrame, ttl: int = DEFAULT_TTL) -> DataFrame:
    """Add the run in force at each event: ``run_start``, its first ts; also ``last_write`` before it and ``new_run``.

    A gap of more than ``ttl`` seconds from the previous message (in (ts, seq)
    order) starts a new run; a gap of exactly ``ttl`` does not.  Events without
    ``seq`` only read: they come after messages of the same ts and start nothing.

    Each session is scanned by the hour, so a very long one does not end up in
    a single task; one row per hour carries the state over to later hours.
    """
    is_write, longest = F.col("seq").isNotNull(), F.lit(ttl * 1_000_000)
    write = F.when(is_write, F.col("ts"))
    in_hour = Window.partitionBy("session_id", "_hour").orderBy("ts", F.col("seq").asc_nulls_last())
    local = events.withColumn("_hour", time_bucket("ts")).withColumn(
        "_before", F.last(write, True).over(in_hour.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_start", F.when(_micros("ts") - _micros("_before") > longest, write)).withColumn(
        "_run", F.last("_start", True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))

    hours = local.groupBy("session_id", "_hour").agg(F.min(write).alias("_first"), F.max(write).alias("_last"),
                                                     F.max("_start").alias("_latest"))
    earlier = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_earlier", F.max("_last").over(earlier)).withColumn(
        "_opens", F.when(F.col("_earlier").isNull() | (_micros("_first") - _micros("_earlier") > longest), F.col("_first")))
    hours = hours.select("session_id", "_hour", "_earlier", "_opens",
                         F.last(F.coalesce("_latest", "_opens"), True).over(earlier).alias("_carried"))

    opened = F.when(F.col("ts") >= F.col("_opens"), F.col("_opens"))  # by the first message of the hour
    return local.join(hours, ["session_id", "_hour"]).select(
        *events.columns, F.coalesce("_run", opened, "_carried").alias("run_start"),
        F.coalesce("_before", "_earlier").alias("last_write"),
        (is_write & (F.col("_start").isNotNull() | (F.col("_before").isNull() & F.col("_opens").isNotNull()))).alias("new_run"))


def live_history(messages: DataFrame, questions: DataFrame, ttl: int = DEFAULT_TTL) -> DataFrame:
    """The messages each question's session still holds when it is asked.

    Questions are read events among the messages.  The session is live when
    the last message at or before ``asked_at`` is at most ``ttl`` older; it
    then holds that message's run up to ``asked_at``.
    """
    asked = questions.where(F.col("session_id").isNotNull()).select("query_id", "session_id", F.col("asked_at").alias("ts"))
    marked = mark_runs(messages.unionByName(asked, allowMissingColumns=True), ttl)
    live = marked.where(F.col("seq").isNull() & (_micros("ts") - _micros("last_write") <= ttl * 1_000_000)).select(
        "query_id", "session_id", "run_start", F.col("ts").alias("asked_at"))
    held = marked.where(F.col("seq").isNotNull()).drop("query_id").join(live, ["session_id", "run_start"])
    return held.where(F.col("ts") <= F.col("asked_at")).select("query_id", "session_id", "seq", "ts", "role", "text")


def message_line() -> F.Column:
    prefix = F.create_map(*[x for k, v in ROLE_PREFIX.items() for x in (F.lit(k), F.lit(v))])[F.col("role")]
    return F.concat(prefix, F.coalesce(F.col("text"), F.lit("")))


def render(rows: DataFrame, group: list[str], out: str = "chat_history") -> DataFrame:
    """Join each group's messages as role-prefixed lines in (ts, seq) order."""
    lines = rows.select(*group, F.struct("ts", "seq", message_line().alias("line")).alias("_l"))
    return (lines.groupBy(*group)
            .agg(F.array_sort(F.collect_list("_l")).alias("_ls"))
            .select(*group, F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias(out),
                    F.size("_ls").cast("bigint").alias("messages")))


def render_history(held: DataFrame) -> DataFrame:
    return render(held, ["query_id", "session_id"]).select("query_id", "session_id", "chat_history", "messages")


def session_activity(messages: DataFrame, ttl: int = DEFAULT_TTL) -> DataFrame:
    """Per session: message counts by role, first and last ts, and number of runs."""
    marked = mark_runs(messages, ttl)
    return marked.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == "human").alias("human_messages"),
        F.count_if(F.col("role") == "ai").alias("ai_messages"),
        F.count_if(F.col("role") == "system").alias("system_messages"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if("new_run").alias("runs"))


def exchanges_to_messages(messages: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Messages that record each exchange: a human message, then an AI message.

    ``exchanges`` has (query_id, session_id, asked_at, question, answer).
    Within a session they are ordered by (asked_at, query_id); ``seq``
    continues from the session's greatest stored seq without gaps.
    """
    base = messages.groupBy("session_id").agg(F.max("seq").alias("_base"))
    ex = exchanges.withColumn("_bucket", time_bucket("asked_at"))
    ex = running_count(ex, ["session_id"], ["asked_at", "query_id"], "_n").drop("_bucket")
    ex = ex.join(base, "session_id", "left").withColumn("_base", F.coalesce("_base", F.lit(0)))
    pair = F.array(F.struct(F.lit(1).alias("k"), F.lit("human").alias("role"), F.col("question").alias("text")),
                   F.struct(F.lit(2).alias("k"), F.lit("ai").alias("role"), F.col("answer").alias("text")))
    return (ex.select("session_id", "asked_at", "_base", "_n", F.inline(pair))
            .select("session_id", (F.col("_base") + 2 * (F.col("_n") - 1) + F.col("k")).cast("bigint").alias("seq"),
                    F.col("asked_at").alias("ts"), "role", "text"))
