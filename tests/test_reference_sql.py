"""Every query with a reference statement returns the same rows as DuckDB running that statement."""

import os

import pytest
from reference import compare

from tidemark.plans import analysis, history, loading, panels, questions, retrieval
from tidemark.plans import reference_sql as R

CASES = {
    "strip_quotes": (panels.strip_quotes, R.STRIP_QUOTES_SQL),
    "coerce_numeric": (panels.coerce_numeric, R.COERCE_NUMERIC_SQL),
    "format_date": (panels.format_date, R.FORMAT_DATE_SQL),
    "month_start": (panels.month_start, R.MONTH_START_SQL),
    "months_ago": (panels.months_ago, R.MONTHS_AGO_SQL),
    "ingest_observations": (loading.ingest_observations, R.INGEST_OBSERVATIONS_SQL),
    "consolidate_observations": (loading.consolidate_observations, R.CONSOLIDATE_OBSERVATIONS_SQL),
    "read_series": (panels.read_series, R.READ_SERIES_SQL),
    "observation_quality_report": (panels.observation_quality_report, R.OBSERVATION_QUALITY_REPORT_SQL),
    "observation_revisions": (panels.observation_revisions, R.OBSERVATION_REVISIONS_SQL),
    "fetch_failures": (panels.fetch_failures, R.FETCH_FAILURES_SQL),
    "real_time_panel": (panels.real_time_panel, R.REAL_TIME_PANEL_SQL),
    "leading_indicators": (panels.leading_indicators, R.LEADING_INDICATORS_SQL),
    "late_arrivals": (panels.late_arrivals, R.LATE_ARRIVALS_SQL),
    "catalog_mismatches": (panels.catalog_mismatches, R.CATALOG_MISMATCHES_SQL),
    "latest_value_per_series": (panels.latest_value_per_series, R.LATEST_VALUE_PER_SERIES_SQL),
    "align_series": (panels.align_series, R.ALIGN_SERIES_SQL),
    "interpolate_quadratic": (panels.interpolate_quadratic, R.INTERPOLATE_QUADRATIC_SQL),
    "fill_backward": (panels.fill_backward, R.FILL_BACKWARD_SQL),
    "fill_forward": (panels.fill_forward, R.FILL_FORWARD_SQL),
    "resample_daily": (panels.resample_daily, R.RESAMPLE_DAILY_SQL),
    "prepare_panel": (panels.prepare_panel, R.PREPARE_PANEL_SQL),
    "wide_panel": (panels.wide_panel, R.WIDE_PANEL_SQL),
    "panel_fill_report": (panels.panel_fill_report, R.PANEL_FILL_REPORT_SQL),
    "load_cycles": (loading.load_cycles, R.LOAD_CYCLES_SQL),
    "duration_days": (analysis.duration_days, R.DURATION_DAYS_SQL),
    "filter_phase": (analysis.filter_phase, R.FILTER_PHASE_SQL),
    "phase_durations": (analysis.phase_durations, R.PHASE_DURATIONS_SQL),
    "longest_expansions": (questions.longest_expansions, R.LONGEST_EXPANSIONS_SQL),
    "yield_curve_inversions": (questions.yield_curve_inversions, R.YIELD_CURVE_INVERSIONS_SQL),
    "year_over_year_change": (analysis.year_over_year_change, R.YEAR_OVER_YEAR_CHANGE_SQL),
    "monthly_summary": (analysis.monthly_summary, R.MONTHLY_SUMMARY_SQL),
    "series_max": (analysis.series_max, R.SERIES_MAX_SQL),
    "series_avg": (analysis.series_avg, R.SERIES_AVG_SQL),
    "series_median": (analysis.series_median, R.SERIES_MEDIAN_SQL),
    "series_change": (analysis.series_change, R.SERIES_CHANGE_SQL),
    "sort_by_date": (analysis.sort_by_date, R.SORT_BY_DATE_SQL),
    "top_k": (analysis.top_k, R.TOP_K_SQL),
    "series_stats_by_year": (analysis.series_stats_by_year, R.SERIES_STATS_BY_YEAR_SQL),
    "series_avg_by_cycle": (analysis.series_avg_by_cycle, R.SERIES_AVG_BY_CYCLE_SQL),
    "select_series": (analysis.select_series, R.SELECT_SERIES_SQL),
    "filter_period": (analysis.filter_period, R.FILTER_PERIOD_SQL),
    "latest_rows": (analysis.latest_rows, R.LATEST_ROWS_SQL),
    "join_cycles": (analysis.join_cycles, R.JOIN_CYCLES_SQL),
    "rows_at_phase_bounds": (analysis.rows_at_phase_bounds, R.ROWS_AT_PHASE_BOUNDS_SQL),
    "max_unemployment_last_year": (questions.max_unemployment_last_year, R.MAX_UNEMPLOYMENT_LAST_YEAR_SQL),
    "avg_production_prev_month": (questions.avg_production_prev_month, R.AVG_PRODUCTION_PREV_MONTH_SQL),
    "lowest_10y_yields": (questions.lowest_10y_yields, R.LOWEST_10Y_YIELDS_SQL),
    "indicators_for_quarter": (questions.indicators_for_quarter, R.INDICATORS_FOR_QUARTER_SQL),
    "latest_saudi_production": (questions.latest_saudi_production, R.LATEST_SAUDI_PRODUCTION_SQL),
    "unemployment_at_recession_bounds": (questions.unemployment_at_recession_bounds,
                                         R.UNEMPLOYMENT_AT_RECESSION_BOUNDS_SQL),
    "avg_participation_last_year": (questions.avg_participation_last_year, R.AVG_PARTICIPATION_LAST_YEAR_SQL),
    "two_year_yield_trailing": (questions.two_year_yield_trailing, R.TWO_YEAR_YIELD_TRAILING_SQL),
    "max_qatar_production_last_year": (questions.max_qatar_production_last_year, R.MAX_QATAR_PRODUCTION_LAST_YEAR_SQL),
    "median_short_rates": (questions.median_short_rates, R.MEDIAN_SHORT_RATES_SQL),
    "yield_curve_over_cycle": (questions.yield_curve_over_cycle, R.YIELD_CURVE_OVER_CYCLE_SQL),
    "build_examples": (retrieval.build_examples, R.BUILD_EXAMPLES_SQL),
    "embed_text_hashed": (retrieval.embed_text_hashed, R.EMBED_TEXT_HASHED_SQL),
    "nearest_examples": (retrieval.nearest_examples, R.NEAREST_EXAMPLES_SQL),
    "ingest_messages": (history.ingest_messages, R.INGEST_MESSAGES_SQL),
    "session_activity": (history.session_activity, R.SESSION_ACTIVITY_SQL),
    "live_history": (history.live_history, R.LIVE_HISTORY_SQL),
    "render_history": (history.render_history, R.RENDER_HISTORY_SQL),
}

# Queries most exposed to NULLs, repeated rows and repeated keys, also run on the odd tables.
ODD = ["coerce_numeric", "ingest_observations", "consolidate_observations", "observation_quality_report",
       "observation_revisions", "fetch_failures", "late_arrivals", "real_time_panel", "leading_indicators", "prepare_panel", "panel_fill_report",
       "load_cycles", "build_examples", "nearest_examples", "ingest_messages", "session_activity", "live_history",
       "render_history", "yield_curve_inversions", "year_over_year_change",
       "monthly_summary", "latest_rows", "sort_by_date", "median_short_rates"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_smallest_scale(spark, data_dir, name):
    fn, sql = CASES[name]
    root = os.path.join(data_dir, "sf0.001")
    ok, msg = compare(fn(spark, root), root, sql)
    assert ok, msg


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd_tables(spark, data_dir, name):
    fn, sql = CASES[name]
    root = os.path.join(data_dir, "odd")
    ok, msg = compare(fn(spark, root), root, sql)
    assert ok, msg
