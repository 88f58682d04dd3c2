"""Plans of jobs whose rows multiply: what they shuffle must follow their input; all series are made up here."""

import datetime as dt
import re

from tidemark.operators import timeseries
from tidemark.operators.analytics import year_over_year
from tidemark.operators.observations import leading_indicators
from tidemark.plans import panels
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.sources.stores import CurrentStore
from tidemark.sources.tables import read_table


def shuffled_by(df, capsys) -> list[str]:
    """The keys of every shuffle in the plan of ``df``."""
    capsys.readouterr()
    df.explain()
    return re.findall(r"hashpartitioning\((.*), \d+\)", capsys.readouterr().out)


def test_pairs_of_series_are_summed_where_they_meet(spark, capsys):
    rows = [(s, dt.date(2000 + m // 12, m % 12 + 1, 1), float((m * (7 + i)) % 31)) for i, s in enumerate("ABC") for m in range(60)]
    found = leading_indicators(spark.createDataFrame(rows, "series_id string, obs_date date, value double"), ["A"], "2010-01-01")
    assert not [keys for keys in shuffled_by(found, capsys) if "lag_months" in keys or keys.startswith("month")]
    assert {(r["target"], r["series_id"]) for r in found.collect()} == {("A", "B"), ("A", "C")}


def test_frames_are_spread_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(timeseries, "ROWS_PER_TASK", 50)
    rows = [("p", f"S{s}", dt.date(2020, 1, 1) + dt.timedelta(days=s * 7 + d), float(d)) for s in range(20) for d in range(7)]
    aligned = timeseries.align_series(spark.createDataFrame(rows, "panel string, series_id string, obs_date date, value double"))
    assert aligned.count() == 20 * 140 and aligned.where("value IS NOT NULL").count() == len(rows)
    assert aligned.rdd.getNumPartitions() > 40


def test_tasks_of_a_large_frame_stay_small(spark):
    day = dt.date(2000, 1, 1)
    rows = [("p", "S0", day + dt.timedelta(days=d), 1.0) for d in range(10_000)] + [("p", f"S{s}", day, 1.0) for s in range(1, 300)]
    aligned = timeseries.align_series(spark.createDataFrame(rows, "panel string, series_id string, obs_date date, value double"))
    assert aligned.rdd.getNumPartitions() > 4  # three million rows


def test_first_rows_of_a_store_are_dealt_once(spark, scratch, capsys, monkeypatch):
    append, shuffles = CurrentStore._append, {}

    def watched(self, rows, table):
        shuffles[table] = shuffled_by(rows, capsys)
        append(self, rows, table)

    monkeypatch.setattr(CurrentStore, "_append", watched)
    rows = [(b, s, dt.date(2020 + b, 1, 1), float(b), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, b)) for b in (1, 2) for s in "AB"]
    store = CurrentStore(spark, f"{scratch}/store")
    store.upsert(spark.createDataFrame(rows, "batch_id long, series_id string, obs_date date, value double, loaded_at timestamp, "
                                             "requested_at timestamp"))
    assert shuffles == {"vintages": [], "current": []}
    assert sorted((r["series_id"], r["value"]) for r in store.current().collect()) == [("A", 1.0), ("A", 2.0), ("B", 1.0), ("B", 2.0)]


def test_observations_are_merged_in_parts_of_bounded_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(timeseries, "ROWS_PER_TASK", 10)
    now, day = dt.datetime(2024, 1, 1), dt.date(2020, 1, 1)
    made = {"observations": [dict(batch_id=1, series_id="A", obs_date=day + dt.timedelta(days=i), value=str(i), loaded_at=now)
                             for i in range(400)],
            "fetch_batches": [dict(batch_id=1, requested_at=now)], "series_catalog": [dict(series_id="A", panel="p")]}
    for name, rows in made.items():
        schema = TABLE_SCHEMAS[name]
        df = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        df.repartition(40 if name == "observations" else 1).write.parquet(f"{scratch}/{name}.parquet")
    stage, parts = panels.stage_table, lambda: read_table(spark, scratch, "observations").rdd.getNumPartitions()
    before, within = parts(), []

    def watched(df, name):
        within.append(parts())
        return stage(df, name)

    monkeypatch.setattr(panels, "stage_table", watched)
    assert panels.aligned_panels(spark, scratch).count() == 400
    assert within == [40] and parts() == before < 40


def test_later_rows_of_a_store_meet_stored_ones_in_one_shuffle(spark, scratch, capsys, monkeypatch):
    append, shuffles = CurrentStore._append, []

    def watched(self, rows, table):
        if table == "current":
            shuffles.append(shuffled_by(rows, capsys))
        append(self, rows, table)

    monkeypatch.setattr(CurrentStore, "_append", watched)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        store = CurrentStore(spark, f"{scratch}/store")
        for batch in (2, 1, 3):
            rows = [(batch, s, dt.date(2020, 1, d), batch + d / 10, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, batch))
                    for s in "AB" for d in range(batch, 5)]
            store.upsert(spark.createDataFrame(rows, "batch_id long, series_id string, obs_date date, value double, "
                                                     "loaded_at timestamp, requested_at timestamp"))
    finally:
        spark.conf.set(threshold, before)
    assert len(shuffles) == 3 and not [keys for found in shuffles for keys in found if "batch_id" in keys]
    found = {(r["series_id"], r["obs_date"].day): (r["value"], r["n_vintages"]) for r in store.current().collect()}
    assert found == {(s, d): v for s in "AB" for d, v in {1: (1.1, 1), 2: (2.2, 2), 3: (3.3, 3), 4: (3.4, 3)}.items()}


def test_values_a_year_earlier_are_not_collected(spark, capsys):
    daily = spark.createDataFrame([("p", "A", dt.date(2020, 1, 1), 1.0)], "panel string, series_id string, date date, value double")
    capsys.readouterr()
    year_over_year(daily).explain()
    assert "collect_list" not in capsys.readouterr().out
