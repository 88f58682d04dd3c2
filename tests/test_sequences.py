"""Bucketed ordered scans equal a single window over each key, including a key spanning many buckets."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.history import mark_runs
from tidemark.operators.sequences import running_count, time_bucket


def _rows(seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for s, n in (("hot", 400), ("a", 5), ("b", 1), ("c", 30)):
        t = base
        for i in range(n):
            t += dt.timedelta(seconds=rnd.choice([1, 30, 600, 601, 3600, 7200, 86400 * 3]))
            v = None if rnd.random() < 0.6 else float(i)
            rows.append((s, i + 1, t, v))
    return rows


def test_running_count_equals_a_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, seq long, ts timestamp, v double").withColumn(
        "_bucket", time_bucket("ts"))
    expected = df.select("k", "seq", F.row_number().over(Window.partitionBy("k").orderBy("ts", "seq")).alias("n"))
    got = running_count(df, ["k"], ["ts", "seq"], "n").select("k", "seq", "n")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert df.where("k = 'hot'").select("_bucket").distinct().count() > 50


def test_runs_equal_a_scan_of_each_session(spark):
    """Rows with a value are taken for messages, the others for questions, which see the messages up to their time."""
    rows = [(k, seq if v is not None else None, ts, seq) for k, seq, ts, v in _rows(5)]
    rows += [(k, seq + 1000, ts, seq + 1000) for k, seq, ts, _ in rows if seq]  # two messages at a time
    expected, state = {}, {}
    for k, seq, ts, name in sorted(rows, key=lambda r: (r[0], r[2], r[1] is None, r[1])):
        start, last = state.get(k, (None, None))
        new = seq is not None and (last is None or ts - last > dt.timedelta(seconds=600))
        start = ts if new else start
        expected[k, name] = (start, last, new)
        state[k] = (start, last if seq is None else ts)
    marked = mark_runs(spark.createDataFrame(rows, "session_id string, seq long, ts timestamp, name long"), 600)
    assert {(r.session_id, r.name): (r.run_start, r.last_write, r.new_run) for r in marked.collect()} == expected
