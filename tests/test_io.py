"""Staging CSV round trips, SQL guarding, table creation and the panel refresh."""

import os

import pytest
from pyspark.sql import functions as F

from reference import normalized
from tidemark.plans import loading
from tidemark.plans.loading import refresh_panels_to
from tidemark.plans.panels import core_wide
from tidemark.schemas import wide_schema
from tidemark.sources import csv as csvio
from tidemark.sources.stores import create_tables, read_stored
from tidemark.sqlrun import NotAQuery, run_query


def test_csv_round_trip_binds_by_name(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    wide = core_wide(spark, root, "yield_curve_prices").checkpoint()
    cols = wide.columns
    shuffled = [cols[0]] + list(reversed(cols[1:]))
    csvio.write_csv(wide.select(*shuffled), f"{scratch}/csv")
    lines = csvio.written_lines(spark, f"{scratch}/csv")
    assert lines.where("fields <> 12").count() == 0
    assert lines.where(~F.col("date_text").rlike(r"^\d{4}-\d{2}-\d{2} 00:00:00$")).count() == 0
    loaded = csvio.load_csv(spark, f"{scratch}/csv", shuffled, wide_schema("yield_curve_prices"))
    assert loaded.columns == cols
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, wide.collect()))


def test_csv_malformed_line_fails(spark, scratch):
    path = f"{scratch}/bad"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("2025-01-01 00:00:00,1.5\n2025-01-02 00:00:00\n")
    schema = wide_schema("economic_indicators")
    with pytest.raises(Exception):
        csvio.load_csv(spark, path, ["date", "unrate"], schema).collect()
    with open(f"{path}/part-0.csv", "w") as f:
        f.write("2025-01-01 00:00:00,abc\n")
    with pytest.raises(Exception):
        csvio.load_csv(spark, path, ["date", "unrate"], schema).collect()


def test_run_query_refuses_non_queries(spark):
    spark.createDataFrame([(1,), (2,)], "x int").createOrReplaceTempView("t_guard")
    assert run_query(spark, "SELECT x FROM t_guard ORDER BY x;", limit=1).collect()[0].x == 1
    assert run_query(spark, "SELECT x FROM t_guard -- trailing comment").count() == 2
    for sql in ("DROP TABLE t_guard", "INSERT INTO t_guard VALUES (3)", "SELECT 1; SELECT 2",
                "CREATE TABLE z (a INT) USING parquet"):
        with pytest.raises(NotAQuery):
            run_query(spark, sql)
    assert spark.table("t_guard").count() == 2


def test_create_tables_keeps_rows(spark, scratch):
    paths = create_tables(spark, scratch)
    spark.createDataFrame([(1, None, None, None, None, "Expansion")],
                          "id int, peak_month date, trough_month date, start_date date, end_date date, phase string") \
        .write.mode("append").parquet(paths["business_cycles"])
    create_tables(spark, scratch)
    assert spark.read.parquet(paths["business_cycles"]).count() == 1


def test_refresh_is_repeatable_and_resumes(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = {r.panel: (r.rows, r.error) for r in refresh_panels_to(spark, root, scratch).collect()}
    assert all(e is None for _, e in first.values()) and all(n > 0 for n, _ in first.values())
    daily = spark.read.parquet(f"{scratch}/daily_panels")
    before = normalized(daily.collect())
    again = {r.panel: (r.rows, r.error) for r in refresh_panels_to(spark, root, scratch).collect()}
    assert again == first
    assert normalized(spark.read.parquet(f"{scratch}/daily_panels").collect()) == before
    assert {r.panel: r.n for r in daily.groupBy("panel").agg(F.count("*").alias("n")).collect()} == \
        {p: n for p, (n, _) in first.items()}
    empty = {r.panel: (r.rows, r.error) for r in
             refresh_panels_to(spark, root, scratch, panels=["no_such_panel"]).collect()}
    assert empty["no_such_panel"][0] == 0 and empty["no_such_panel"][1]


def test_refresh_tells_what_the_stored_panel_holds(spark, data_dir, scratch):
    root, panel = os.path.join(data_dir, "sf0.001"), "economic_indicators"
    refresh = lambda as_of: refresh_panels_to(spark, root, scratch, as_of, [panel]).first()
    stored = lambda: read_stored(spark, scratch, "daily_panels").where(F.col("panel") == panel).count()
    late, early = refresh("2026-06-30"), refresh("2020-06-30")
    assert late["rows"] > early["rows"] == stored() > 0
    assert refresh("2026-06-30") == late and stored() == late["rows"]
    none = refresh("2000-01-01")
    assert none["rows"] == 0 and none["error"] and stored() == late["rows"]


def test_created_tables_can_be_read_while_empty(spark, scratch):
    assert all(read_stored(spark, scratch, name).count() == 0 for name in create_tables(spark, scratch))


def test_a_stop_between_two_panels_keeps_the_first(spark, data_dir, scratch, monkeypatch):
    root, panels = os.path.join(data_dir, "sf0.001"), ["economic_indicators", "yield_curve_prices"]
    wide, written = loading.ts.wide_panel, []

    def stop_at_second(daily, panel):
        written.append(panel)
        if len(written) == 2:
            raise KeyboardInterrupt
        return wide(daily, panel)

    monkeypatch.setattr(loading.ts, "wide_panel", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        refresh_panels_to(spark, root, scratch, panels=panels)
    assert all(r["error"] is None for r in refresh_panels_to(spark, root, scratch, panels=panels).collect())
    assert written == [*panels, panels[1]]
