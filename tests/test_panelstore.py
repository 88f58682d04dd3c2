"""Panels refreshed step by step against panels built at once; the observations are made up here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.timeseries import align_series, prepare_panel
from tidemark.sources.panelstore import CELL, PanelStore

SCHEMA = "panel string, series_id string, obs_date date, value double, batch_id long, requested_at timestamp, loaded_at timestamp"


def observations(seed: int) -> list[tuple]:
    """Three panels with daily, monthly and short series; some fetches revise old values or bring missing ones."""
    r, rows = random.Random(seed), []
    for panel, series, start, step, n in [("a", "A1", 2015, 30, 100), ("a", "A2", 2016, 3, 700), ("b", "B1", 2018, 1, 900),
                                          ("b", "B2", 2019, 90, 9), ("c", "C1", 2020, 10, 40), ("d", "D1", 2021, 10, 2)]:
        for batch in range(4):
            for k in range(n):
                if batch == 0 and k < n * .9 or batch and k > n * .85 and panel != "c" or r.random() < .001:
                    value = r.choice([None, r.random()]) if r.random() < .05 else float(k % 17)
                    rows.append((panel, series, dt.date(start, 1, 1) + dt.timedelta(k * step), value, batch,
                                 dt.datetime(2026, 1, 1 + batch), dt.datetime(2026, 2, 1 + batch)))
    return rows


def whole(spark, rows):
    current = spark.createDataFrame(rows, SCHEMA).groupBy(*CELL).agg(F.max_by("value", F.struct("requested_at", "value")).alias("value"))
    aligned = align_series(current)
    return {tuple(r) for r in aligned.collect()}, {tuple(r)[:3]: r["value"] for r in prepare_panel(aligned).collect()}


def days(store) -> dict:
    found = store.daily().collect()
    assert len({tuple(r)[:3] for r in found}) == len(found)
    return {tuple(r)[:3]: r["value"] for r in found}


def same(got: dict, want: dict) -> bool:
    return got.keys() == want.keys() and all(got[k] == v if v is None else got[k] == pytest.approx(v, abs=1e-9) for k, v in want.items())


def test_landing_in_any_order_equals_a_full_build(spark, scratch):
    rows = observations(1)
    random.Random(2).shuffle(rows)
    store, landed = PanelStore(spark, scratch + "/store"), []
    for part in (rows[:1500], rows[1500:1600], [r for r in rows if r[0] == "b"], rows[1600:], rows[:300]):
        before = whole(spark, landed)[0] if landed else set()
        landed += part
        aligned, want = whole(spark, landed)
        changed, errors = store.refresh(spark.createDataFrame(part, SCHEMA))
        assert sorted(changed) == sorted({r[0] for r in aligned ^ before}) and not errors
        assert same(days(store), want)
    assert changed == []


def test_only_near_years_are_stored_again(spark, scratch):
    rows = [("p", "S", dt.date(2010, 1, 1) + dt.timedelta(k), float(k % 7), 1, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))
            for k in range(3000)]
    store = PanelStore(spark, scratch + "/store")
    store.refresh(spark.createDataFrame(rows, SCHEMA))
    revised = [("p", "S", dt.date(2014, 6, 1), 99.0, 2, dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 2))]
    assert store.refresh(spark.createDataFrame(revised, SCHEMA)) == (["p"], {})
    versions = store._read("spans").groupBy("year").count().where("count > 1").collect()
    assert [r["year"] for r in versions] == [2014]
    assert same(days(store), whole(spark, rows + revised)[1])


def test_files_and_rows_of_a_store_follow_its_series(spark, scratch):
    rows = [(f"p{p}", f"S{p}", dt.date(2010, 1, 1) + dt.timedelta(300 * k), float(k), 1, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))
            for p in range(30) for k in range(3)]
    store = PanelStore(spark, scratch + "/store")
    store.refresh(spark.createDataFrame(rows, SCHEMA))
    assert all(len(store._read(table).inputFiles()) < 30 for table in ("inputs", "daily"))
    assert store._read("daily").count() == 30 * 2 and store.daily().count() == 30 * 601


class Stopping(PanelStore):
    """Stops after the days of panel b are written and before they are entered."""

    def _apply(self, newer, panels):
        self.stops = "b" in panels
        return super()._apply(newer, panels)

    def _read(self, table):
        if table == "daily" and self.stops:
            raise RuntimeError("stopped")
        return super()._read(table)


def test_a_stop_harms_nothing_and_no_other_panel(spark, scratch):
    rows = observations(3)
    landed = spark.createDataFrame(rows, SCHEMA)
    changed, errors = Stopping(spark, scratch + "/store").refresh(landed)
    assert changed == ["a", "c", "d"] and list(errors) == ["b"]
    store, want = PanelStore(spark, scratch + "/store"), whole(spark, rows)[1]
    assert same(days(store), {k: v for k, v in want.items() if k[0] != "b"})
    assert store.refresh(landed) == (["b"], {})
    assert same(days(store), want)
