"""Session runs, live history at question time, transcripts, appends and the streaming runs."""

import datetime as dt


from tidemark.operators import history as hi
from tidemark.streaming.history import message_stream, session_runs, start_run_sink

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)
MSG = "session_id string, seq long, ts timestamp, role string, text string, received_at timestamp"
QST = "query_id long, session_id string, asked_at timestamp, question string, embedding array<float>"


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _messages(spark):
    # Chat turns made up for the test.
    rows = [("s1", 1, _at(0), " Human ", "hi", _at(0)), ("s1", 2, _at(600), "ai", "hello", _at(600)),
            ("s1", 3, _at(1201), "HUMAN", None, _at(1201)), ("s1", 3, _at(1201), "HUMAN", None, _at(1201)),
            ("s1", 4, _at(1210), "robot", "??", _at(1210)), ("s2", 1, _at(5), "system", "be brief", _at(5))]
    return spark.createDataFrame(rows, MSG)


def test_clean_messages_and_activity(spark):
    good = hi.clean_messages(_messages(spark))
    assert good.count() == 4
    act = {r.session_id: r for r in hi.session_activity(good).collect()}
    assert act["s1"].messages == 3 and act["s1"].runs == 2 and act["s1"].human_messages == 2
    assert act["s2"].system_messages == 1 and act["s2"].runs == 1


def test_live_history_expiry_rule(spark):
    good = hi.clean_messages(_messages(spark))
    qs = spark.createDataFrame([(1, "s1", _at(1300), "q", None), (2, "s1", _at(1802), "q", None),
                                (3, "s1", _at(700), "q", None), (4, None, _at(700), "q", None),
                                (5, "s1", _at(-5), "q", None)], QST)
    held = hi.live_history(good, qs)
    by_q = {}
    for r in held.collect():
        by_q.setdefault(r.query_id, []).append(r.seq)
    assert {q: sorted(v) for q, v in by_q.items()} == {1: [3], 3: [1, 2]}
    text = {r.query_id: r.chat_history for r in hi.render_history(held).collect()}
    assert text == {1: "Human: ", 3: "Human: hi\nAI: hello"}


def test_exchanges_continue_seq(spark):
    good = hi.clean_messages(_messages(spark))
    ex = spark.createDataFrame([(10, "s1", _at(2000), "why?", "answer 10"), (11, "s1", _at(1999), "how?", "answer 11"),
                                (12, "s9", _at(1), "new", "answer 12")],
                               "query_id long, session_id string, asked_at timestamp, question string, answer string")
    rows = sorted((r.session_id, r.seq, r.role, r.text) for r in hi.exchanges_to_messages(good, ex).collect())
    assert rows == [("s1", 4, "human", "how?"), ("s1", 5, "ai", "answer 11"), ("s1", 6, "human", "why?"),
                    ("s1", 7, "ai", "answer 10"), ("s9", 1, "human", "new"), ("s9", 2, "ai", "answer 12")]


def test_stream_runs_equal_batch_runs_across_files_and_restart(spark, scratch):
    # Messages arrive in received_at order across three files; the last file only moves time on.
    rows = [("s1", 1, _at(0), "human", "a", _at(1)), ("s1", 2, _at(600), "ai", "b", _at(601)),
            ("s1", 2, _at(600), "ai", "b", _at(601)), ("s1", 3, _at(1201), "human", "c", _at(1202)),
            ("s2", 1, _at(100), "human", "late", _at(100 + 7 * 3600))]
    src = f"{scratch}/landing"
    spark.createDataFrame(rows[:3], MSG).write.parquet(f"{src}/part=1")
    spark.createDataFrame(rows[3:4], MSG).write.parquet(f"{src}/part=2")
    out, ckpt = f"{scratch}/runs", f"{scratch}/ckpt"
    start_run_sink(session_runs(message_stream(spark, src + "/*", max_files_per_trigger=1)), out, ckpt).awaitTermination()
    spark.createDataFrame(rows[4:] + [("zz", 1, _at(10 ** 6), "system", None, _at(10 ** 6))], MSG) \
        .write.parquet(f"{src}/part=3")
    for _ in range(2):
        start_run_sink(session_runs(message_stream(spark, src + "/*", max_files_per_trigger=1)), out,
                       ckpt).awaitTermination()
    got = sorted((r.session_id, r.messages, r.transcript) for r in spark.read.parquet(out).where("session_id != 'zz'")
                 .collect())
    assert got == [("s1", 1, "Human: c"), ("s1", 2, "Human: a\nAI: b")]
