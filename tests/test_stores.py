"""Keyed appends, the current-values upsert, and the observation stream."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reference import normalized
from tidemark.operators import observations as ob
from tidemark.plans.loading import create_tables_to, stream_observations_to
from tidemark.sources.stores import CurrentStore, KeyViolation, append_keyed
from tidemark.sources.tables import read_table


def test_append_keyed_modes(spark, scratch):
    target = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert append_keyed(first, target, "k") == 2
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    with pytest.raises(KeyViolation):
        append_keyed(batch, target, "k", "error")
    assert spark.read.parquet(target).count() == 2
    assert append_keyed(batch, target, "k", "skip") == 1
    assert append_keyed(batch, target, "k", "skip") == 0
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    for bad in ([(None, "x")], [(7, "x"), (7, "y")]):
        with pytest.raises(KeyViolation):
            append_keyed(spark.createDataFrame(bad, "k int, v string"), target, "k", "skip")
    assert spark.read.parquet(target).count() == 3


def _clean(spark, root):
    good, _ = ob.split_observations(read_table(spark, root, "observations"), read_table(spark, root, "fetch_batches"))
    return good


def test_upsert_idempotent_and_order_free(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    clean = _clean(spark, root).checkpoint()
    expected = normalized(ob.consolidate(clean).select(*ob.CURRENT_COLUMNS).collect())
    store = CurrentStore(spark, f"{scratch}/store")
    late, early = clean.where("batch_id % 3 = 0"), clean.where("batch_id % 3 <> 0")
    store.upsert(late)
    store.upsert(early)
    store.upsert(late)
    assert normalized(store.current().select(*ob.CURRENT_COLUMNS).collect()) == expected


def test_stream_restart_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    landing = f"{scratch}/landing"
    obs = read_table(spark, root, "observations")
    # Land the table as several files in loaded_at order, in two deliveries.
    ordered = obs.orderBy("loaded_at").repartitionByRange(4, "loaded_at")
    ordered.write.parquet(f"{landing}/first")
    os.makedirs(f"{landing}/flat")
    files = sorted(f for f in os.listdir(f"{landing}/first") if f.endswith(".parquet"))
    for i, f in enumerate(files[:2]):
        shutil.copy(f"{landing}/first/{f}", f"{landing}/flat/observations-{i}.parquet")
    for name in ("fetch_batches",):
        shutil.copy(f"{root}/{name}.parquet", f"{landing}/flat/{name}.parquet")
    out = f"{scratch}/stream"
    stream_observations_to(spark, f"{landing}/flat", out, max_files_per_trigger=1)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f"{landing}/first/{f}", f"{landing}/flat/observations-{i}.parquet")
    got = stream_observations_to(spark, f"{landing}/flat", out, max_files_per_trigger=1)
    expected = ob.consolidate(_clean(spark, root)).select(*ob.CURRENT_COLUMNS)
    assert normalized(got.collect()) == normalized(expected.collect())


def test_store_starts_with_a_batch_without_rows(spark, data_dir, scratch):
    clean = _clean(spark, os.path.join(data_dir, "sf0.001"))
    store = CurrentStore(spark, f"{scratch}/store")
    store.upsert(clean.limit(0))
    assert store.current().select(*ob.CURRENT_COLUMNS).count() == 0
    store.upsert(clean.where("series_id = 'UNRATE'"))
    assert store.current().count() > 0


def test_a_stopped_upsert_loses_nothing_and_small_batches_leave_files_alone(spark, scratch, monkeypatch):
    # Made-up fetches: batch 2 revises one value, batch 3 repeats it.
    schema = "batch_id long, series_id string, obs_date string, value double, loaded_at string, requested_at string"
    rows = spark.createDataFrame([
        (1, "A", "2020-01-01", 1.0, "2024-01-01", "2024-01-01"), (1, "A", "2021-01-01", 5.0, "2024-01-01", "2024-01-01"),
        (3, "A", "2021-01-01", 6.0, "2024-03-01", "2024-03-01"), (2, "A", "2021-01-01", 6.0, "2024-02-01", "2024-02-01"),
        (4, "A", "2021-01-01", None, "2024-04-01", "2024-04-01")], schema)
    rows = rows.select("batch_id", "series_id", *(F.col(c).cast(t).alias(c) for c, t in (
        ("obs_date", "date"), ("value", "double"), ("loaded_at", "timestamp"), ("requested_at", "timestamp"))))
    store = CurrentStore(spark, f"{scratch}/store")
    files = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(scratch) for f in fs
                     if f.endswith(".parquet")}
    store.upsert(rows.where("batch_id in (1, 3)"))
    before, append = files(), CurrentStore._append

    def stop(self, df, table):
        if table == "current":
            raise RuntimeError("stopped")
        append(self, df, table)

    monkeypatch.setattr(CurrentStore, "_append", stop)
    with pytest.raises(RuntimeError):
        store.upsert(rows.where("batch_id in (2, 4)"))
    monkeypatch.undo()
    assert {r.value for r in store.current().where("year(obs_date) = 2020").collect()} == {1.0}
    store.upsert(rows.where("batch_id in (2, 4)"))
    after = files()
    assert before.items() <= after.items()
    assert all("year=2021" in f for f in after.keys() - before.keys())
    assert [(str(r.obs_date), r.value, r.n_vintages) for r in store.current().orderBy("obs_date").collect()] == [
        ("2020-01-01", 1.0, 1), ("2021-01-01", None, 4)]
    log = ob.revision_log(store.vintages()).where("year(obs_date) = 2021").orderBy("revision").collect()
    assert [(r.revision, r.value, r.batch_id, r.replaced_at and r.replaced_at.month) for r in log] == [
        (1, 5.0, 1, 2), (2, 6.0, 2, 4), (3, None, 4, None)]


def test_created_tables_can_be_read_and_keep_their_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        rows = create_tables_to(spark, root, f"{scratch}/warehouse").collect()
    stored = {r.table_name: r.rows for r in rows}
    cycles = stored.pop("business_cycles")
    assert cycles > 0 and set(stored.values()) == {0} and len(stored) == 3
    columns = [(r.position, r.column_name, r.column_type) for r in rows if r.table_name == "economic_indicators"]
    assert sorted(columns) == [(1, "date", "DATE"), *((i, c, "DOUBLE") for i, c in enumerate(
        ("unrate", "payems", "icsa", "civpart", "indpro"), 2))]
