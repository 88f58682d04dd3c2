"""Reference SQL (DuckDB dialect) stating what each query returns, used as an independent check.

The landed tables are expected as views under their own names.  The panel
chain is written out in plain SQL: the quadratic spline is solved with two
recursive CTEs, a forward sweep and a back substitution of the tridiagonal
system, and evaluated with an as-of join from each gap to the segment
starting before it.  These statements are simple and slow on purpose; they
restate the rules rather than the distributed plan.
"""

from __future__ import annotations

from tidemark.schemas import CORE_TICKERS

AS_OF = "DATE '2026-06-30'"
HISTORY_START = "DATE '2000-12-31'"

# Clean rows: known batch, non-NULL date, ticker trimmed and upper-cased, and
# the value parsed by the numeral rule after stripping quotes.
CLEAN_CTE = r"""
clean AS (
  SELECT o.batch_id, upper(trim(o.series_id)) AS series_id, o.obs_date,
         CASE WHEN regexp_matches(s.v, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                   AND NOT isinf(TRY_CAST(trim(s.v) AS DOUBLE))
              THEN TRY_CAST(trim(s.v) AS DOUBLE) END AS value,
         o.loaded_at, b.requested_at
  FROM observations o
  JOIN fetch_batches b ON b.batch_id = o.batch_id
  CROSS JOIN LATERAL (SELECT regexp_replace(o.value, '^''+|''+$', '', 'g') AS v) s
  WHERE o.obs_date IS NOT NULL
)"""

CURRENT_CTE = r"""
vint AS (
  SELECT series_id, obs_date, count(DISTINCT batch_id) AS n_vintages FROM clean GROUP BY series_id, obs_date
),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY series_id, obs_date
                                 ORDER BY requested_at DESC, batch_id DESC, loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM clean c
),
current AS (
  SELECT r.series_id, r.obs_date, r.value, r.batch_id, r.requested_at, v.n_vintages
  FROM ranked r JOIN vint v USING (series_id, obs_date) WHERE r.rn = 1
)"""

ALIGN_CTE = rf"""
members AS (SELECT upper(trim(series_id)) AS series_id, panel FROM series_catalog WHERE panel IS NOT NULL),
prows AS (
  SELECT m.panel, c.series_id, c.obs_date AS date, c.value
  FROM current c JOIN members m USING (series_id)
  WHERE c.obs_date BETWEEN {HISTORY_START} AND {AS_OF}
),
grid AS (SELECT DISTINCT panel, date FROM prows),
ser AS (SELECT DISTINCT panel, series_id FROM prows),
aligned AS (
  SELECT g.panel, s.series_id, g.date, r.value
  FROM grid g JOIN ser s USING (panel)
  LEFT JOIN prows r ON r.panel = g.panel AND r.series_id = s.series_id AND r.date = g.date
)"""

SPLINE_CTE = r"""
pts AS (
  SELECT panel, series_id, date, value AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x,
         row_number() OVER (PARTITION BY panel, series_id ORDER BY date) - 1 AS i,
         count(*) OVER (PARTITION BY panel, series_id) AS n
  FROM aligned WHERE value IS NOT NULL
),
seg AS (
  SELECT panel, series_id, i, n, x, y,
         lead(x) OVER w - x AS h, lead(y) OVER w AS y1, (lead(y) OVER w - y) / (lead(x) OVER w - x) AS d
  FROM pts WINDOW w AS (PARTITION BY panel, series_id ORDER BY i)
),
eq AS (
  SELECT b.panel, b.series_id, b.i AS j, b.n, a.h AS lo, b.h AS up,
         3 * (a.h + b.h) + CASE WHEN b.i = 1 THEN a.h ELSE 0 END
                         + CASE WHEN b.i = b.n - 2 THEN b.h ELSE 0 END AS dg,
         4 * (b.d - a.d) AS rhs
  FROM seg a JOIN seg b ON a.panel = b.panel AND a.series_id = b.series_id AND b.i = a.i + 1
  WHERE b.n >= 3 AND b.i <= b.n - 2
),
fwd AS (
  SELECT panel, series_id, j, n, CASE WHEN j < n - 2 THEN up / dg ELSE 0 END AS cp, rhs / dg AS dp
  FROM eq WHERE j = 1
  UNION ALL
  SELECT e.panel, e.series_id, e.j, e.n,
         CASE WHEN e.j < e.n - 2 THEN e.up / (e.dg - e.lo * f.cp) ELSE 0 END,
         (e.rhs - e.lo * f.dp) / (e.dg - e.lo * f.cp)
  FROM fwd f JOIN eq e ON e.panel = f.panel AND e.series_id = f.series_id AND e.j = f.j + 1
),
bwd AS (
  SELECT panel, series_id, j, n, dp AS c FROM fwd WHERE j = n - 2
  UNION ALL
  SELECT f.panel, f.series_id, f.j, f.n, f.dp - f.cp * b.c
  FROM bwd b JOIN fwd f ON f.panel = b.panel AND f.series_id = b.series_id AND f.j = b.j - 1
),
coef AS (
  SELECT panel, series_id, j AS i, c FROM bwd
  UNION ALL SELECT panel, series_id, 0, c FROM bwd WHERE j = 1
  UNION ALL SELECT panel, series_id, n - 1, c FROM bwd WHERE j = n - 2
),
segc AS (
  SELECT s.panel, s.series_id, s.x, s.y, s.y1, s.h, s.d, c0.c AS ci, c1.c AS cj
  FROM seg s
  JOIN coef c0 ON c0.panel = s.panel AND c0.series_id = s.series_id AND c0.i = s.i
  JOIN coef c1 ON c1.panel = s.panel AND c1.series_id = s.series_id AND c1.i = s.i + 1
  WHERE s.i < s.n - 1
),
gaps AS (
  SELECT panel, series_id, date, CAST(date - DATE '1970-01-01' AS DOUBLE) AS z FROM aligned WHERE value IS NULL
),
gapfill AS (
  SELECT g.panel, g.series_id, g.date,
         CASE WHEN g.z - s.x <= s.h / 2
              THEN s.y + (s.d - s.h * (3 * s.ci + s.cj) / 4) * (g.z - s.x) + s.ci * (g.z - s.x) * (g.z - s.x)
              ELSE s.y1 + (s.d + s.h * (s.ci + 3 * s.cj) / 4) * (g.z - s.x - s.h)
                   + s.cj * (g.z - s.x - s.h) * (g.z - s.x - s.h) END AS v
  FROM gaps g ASOF JOIN segc s ON g.panel = s.panel AND g.series_id = s.series_id AND g.z >= s.x
  WHERE g.z < s.x + s.h
),
interp AS (
  SELECT a.panel, a.series_id, a.date, coalesce(a.value, f.v) AS value
  FROM aligned a LEFT JOIN gapfill f USING (panel, series_id, date)
)"""

DAILY_CTE = r"""
filled AS (
  SELECT panel, series_id, date,
         coalesce(value,
                  first_value(value IGNORE NULLS) OVER (PARTITION BY panel, series_id ORDER BY date
                                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                  last_value(value IGNORE NULLS) OVER (PARTITION BY panel, series_id ORDER BY date
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS value
  FROM interp
),
spans AS (
  SELECT *, lead(date) OVER (PARTITION BY panel, series_id ORDER BY date) AS nxt FROM filled
),
daily AS (
  SELECT s.panel, s.series_id, CAST(t.d AS DATE) AS date, s.value
  FROM spans s,
       LATERAL (SELECT unnest(generate_series(CAST(s.date AS TIMESTAMP),
                                              CAST(coalesce(s.nxt - 1, s.date) AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS d) t
)"""

PANEL_CHAIN = ",".join([CLEAN_CTE, CURRENT_CTE, ALIGN_CTE, SPLINE_CTE, DAILY_CTE])

# Core panel tickers in stored column order (same lists as the wide tables).
_CORE = {
    "economic_indicators": ["UNRATE", "PAYEMS", "ICSA", "CIVPART", "INDPRO"],
    "yield_curve_prices": ["DGS1MO", "DGS3MO", "DGS6MO", "DGS1", "DGS2", "DGS3", "DGS5", "DGS7", "DGS10", "DGS20",
                           "DGS30"],
    "production_data": ["SAUNGDPMOMBD", "ARENGDPMOMBD", "IRNNGDPMOMBD", "SAUNXGO", "QATNGDPMOMBD", "KAZNGDPMOMBD",
                        "IRQNXGO", "IRNNXGO", "KWTNGDPMOMBD", "IPN213111S", "PCU213111213111", "DPCCRV1Q225SBEA"],
}


def _wide_cte(panel: str, name: str) -> str:
    cols = ", ".join(f"max(CASE WHEN series_id = '{t}' THEN value END) AS {t.lower()}" for t in _CORE[panel])
    return f"""
{name} AS (
  SELECT date, {cols} FROM daily WHERE panel = '{panel}' GROUP BY date
)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


CYCLES_CTE = r"""
cyc0 AS (
  SELECT *, CASE lower(trim(phase)) WHEN 'expansion' THEN 'Expansion' WHEN 'contraction' THEN 'Contraction' END AS ph
  FROM business_cycles
),
cyc1 AS (
  SELECT start_date, end_date, ph AS phase, peak_month, trough_month FROM (
    SELECT *, row_number() OVER (PARTITION BY start_date, end_date, ph ORDER BY id) AS rn FROM cyc0 WHERE ph IS NOT NULL)
  WHERE rn = 1
),
cycles AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS LAST, end_date ASC NULLS LAST) AS INTEGER) AS id,
         peak_month, trough_month, start_date, end_date, phase
  FROM cyc1
)"""

# ---- observations ----------------------------------------------------------------------------

STRIP_QUOTES_SQL = r"""
SELECT batch_id, series_id, obs_date, value, regexp_replace(value, '^''+|''+$', '', 'g') AS stripped
FROM observations
"""

COERCE_NUMERIC_SQL = r"""
SELECT value,
       CASE WHEN regexp_matches(s, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                 AND NOT isinf(TRY_CAST(trim(s) AS DOUBLE))
            THEN TRY_CAST(trim(s) AS DOUBLE) END AS number
FROM (SELECT DISTINCT value, regexp_replace(value, '^''+|''+$', '', 'g') AS s FROM observations)
"""

FORMAT_DATE_SQL = r"""
SELECT DISTINCT obs_date, strftime(obs_date, '%Y-%m-%d 00:00:00') AS date_text
FROM observations WHERE obs_date IS NOT NULL
"""

MONTH_START_SQL = r"""
SELECT DISTINCT obs_date, CAST(date_trunc('month', obs_date) AS DATE) AS this_month,
       CAST(date_trunc('month', obs_date) - INTERVAL 1 MONTH AS DATE) AS prev_month
FROM observations WHERE obs_date IS NOT NULL
"""

MONTHS_AGO_SQL = r"""
SELECT DISTINCT obs_date, CAST(obs_date - INTERVAL 6 MONTH AS DATE) AS six_months_ago
FROM observations WHERE obs_date IS NOT NULL
"""

INGEST_OBSERVATIONS_SQL = _with(CLEAN_CTE) + "SELECT DISTINCT batch_id, series_id, obs_date, value, loaded_at, requested_at FROM clean"

CONSOLIDATE_OBSERVATIONS_SQL = _with(CLEAN_CTE, CURRENT_CTE) + "SELECT * FROM current"

READ_SERIES_SQL = _with(CLEAN_CTE, CURRENT_CTE) + rf"""
SELECT m.panel, c.series_id, c.obs_date, c.value
FROM current c LEFT JOIN (SELECT upper(trim(series_id)) AS series_id, panel FROM series_catalog) m USING (series_id)
WHERE c.series_id IN ({", ".join(f"'{t}'" for p in _CORE.values() for t in p)})
  AND c.obs_date BETWEEN {HISTORY_START} AND {AS_OF}
"""

OBSERVATION_QUALITY_REPORT_SQL = r"""
WITH o AS (
  SELECT upper(trim(o.series_id)) AS sid, o.*, b.batch_id IS NOT NULL AS known,
         trim(regexp_replace(o.value, '^''+|''+$', '', 'g')) AS s
  FROM observations o LEFT JOIN fetch_batches b ON b.batch_id = o.batch_id
),
d AS (SELECT sid, count(*) AS distinct_rows FROM (SELECT DISTINCT sid, batch_id, series_id, obs_date, value, loaded_at FROM o) GROUP BY sid)
SELECT o.sid AS series_id, count(*) AS raw_rows, count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE s = '.') AS missing_marker,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT (
           regexp_matches(s, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           AND coalesce(NOT isinf(TRY_CAST(s AS DOUBLE)), false))) AS unparseable,
       count(*) FILTER (WHERE obs_date IS NULL OR NOT known) AS quarantined,
       count(DISTINCT batch_id) AS batches
FROM o JOIN d USING (sid) GROUP BY o.sid
"""

OBSERVATION_REVISIONS_SQL = _with(CLEAN_CTE) + r"""
, r AS (SELECT DISTINCT * FROM clean WHERE value IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY requested_at, batch_id, loaded_at, value) AS a,
            row_number() OVER (PARTITION BY series_id, obs_date ORDER BY requested_at DESC, batch_id DESC, loaded_at DESC, value DESC) AS z
  FROM r
),
n AS (SELECT series_id, obs_date, count(DISTINCT value) AS distinct_values FROM r GROUP BY ALL HAVING count(DISTINCT value) >= 2)
SELECT n.series_id, n.obs_date, n.distinct_values, f.value AS first_value, l.value AS latest_value,
       l.value - f.value AS revision, f.requested_at AS first_requested_at, l.requested_at AS latest_requested_at
FROM n JOIN o f ON f.series_id = n.series_id AND f.obs_date = n.obs_date AND f.a = 1
       JOIN o l ON l.series_id = n.series_id AND l.obs_date = n.obs_date AND l.z = 1
"""

FETCH_FAILURES_SQL = r"""
WITH f AS (SELECT * FROM fetch_batches WHERE lower(trim(status)) <> 'ok'),
req AS (SELECT DISTINCT batch_id, upper(trim(sid)) AS sid FROM (SELECT batch_id, unnest(series_ids) AS sid FROM f) WHERE sid IS NOT NULL),
got AS (SELECT DISTINCT batch_id, upper(trim(series_id)) AS sid FROM observations),
miss AS (SELECT r.batch_id, count(*) AS missing_series FROM req r ANTI JOIN got g USING (batch_id, sid) GROUP BY r.batch_id),
rows AS (SELECT batch_id, count(*) AS rows_delivered FROM observations GROUP BY batch_id)
SELECT f.batch_id, f.panel, f.status, f.error, f.requested_at, coalesce(rows.rows_delivered, 0) AS rows_delivered,
       coalesce(miss.missing_series, 0) AS missing_series
FROM f LEFT JOIN rows USING (batch_id) LEFT JOIN miss USING (batch_id)
"""

LATE_ARRIVALS_SQL = r"""
SELECT o.batch_id, count(*) AS late_rows,
       CAST(floor(max(epoch_us(o.loaded_at) - epoch_us(b.finished_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM observations o JOIN fetch_batches b ON b.batch_id = o.batch_id
WHERE b.finished_at IS NOT NULL AND epoch_us(o.loaded_at) - epoch_us(b.finished_at) > CAST(86400 AS BIGINT) * 1000000
GROUP BY o.batch_id
"""

CATALOG_MISMATCHES_SQL = _with(CLEAN_CTE, CURRENT_CTE) + r"""
, o AS (SELECT DISTINCT series_id FROM current), c AS (SELECT DISTINCT upper(trim(series_id)) AS series_id FROM series_catalog)
SELECT series_id, 'not_in_catalog' AS kind FROM o WHERE series_id NOT IN (SELECT series_id FROM c)
UNION ALL
SELECT series_id, 'never_observed' FROM c WHERE series_id NOT IN (SELECT series_id FROM o)
"""

LATEST_VALUE_PER_SERIES_SQL = _with(CLEAN_CTE, CURRENT_CTE) + rf"""
SELECT series_id, obs_date, value, requested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS rn
  FROM current WHERE value IS NOT NULL AND obs_date <= {AS_OF}) WHERE rn = 1
"""

# ---- panel chain -----------------------------------------------------------------------------

ALIGN_SERIES_SQL = _with(CLEAN_CTE, CURRENT_CTE, ALIGN_CTE) + "SELECT panel, series_id, date, value FROM aligned"

INTERPOLATE_QUADRATIC_SQL = _with(CLEAN_CTE, CURRENT_CTE, ALIGN_CTE, SPLINE_CTE) + \
    "SELECT panel, series_id, date, value FROM interp"

FILL_BACKWARD_SQL = _with(CLEAN_CTE, CURRENT_CTE, ALIGN_CTE) + r"""
SELECT panel, series_id, date,
       first_value(value IGNORE NULLS) OVER (PARTITION BY panel, series_id ORDER BY date
                                            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS value
FROM aligned
"""

FILL_FORWARD_SQL = _with(CLEAN_CTE, CURRENT_CTE, ALIGN_CTE) + r"""
SELECT panel, series_id, date,
       last_value(value IGNORE NULLS) OVER (PARTITION BY panel, series_id ORDER BY date
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM aligned
"""

RESAMPLE_DAILY_SQL = _with(CLEAN_CTE, CURRENT_CTE, ALIGN_CTE) + r"""
, spans AS (SELECT *, lead(date) OVER (PARTITION BY panel, series_id ORDER BY date) AS nxt FROM aligned)
SELECT s.panel, s.series_id, CAST(t.d AS DATE) AS date, s.value
FROM spans s, LATERAL (SELECT unnest(generate_series(CAST(s.date AS TIMESTAMP), CAST(coalesce(s.nxt - 1, s.date) AS TIMESTAMP),
                                                     INTERVAL 1 DAY)) AS d) t
"""

PREPARE_PANEL_SQL = _with(PANEL_CHAIN) + "SELECT panel, series_id, date, value FROM daily"

WIDE_PANEL_SQL = _with(PANEL_CHAIN, _wide_cte("yield_curve_prices", "w")) + "SELECT * FROM w"

PANEL_FILL_REPORT_SQL = _with(CLEAN_CTE, CURRENT_CTE, ALIGN_CTE, SPLINE_CTE) + r"""
, k AS (
  SELECT a.panel, a.series_id, a.date,
         CASE WHEN a.value IS NOT NULL THEN 'observed' WHEN i.value IS NOT NULL THEN 'spline' ELSE 'edge' END AS kind,
         coalesce(lead(a.date) OVER (PARTITION BY a.panel, a.series_id ORDER BY a.date) - a.date, 1) AS span
  FROM aligned a JOIN interp i USING (panel, series_id, date)
)
SELECT panel, series_id, sum(span) AS days, count(*) FILTER (WHERE kind = 'observed') AS observed,
       count(*) FILTER (WHERE kind = 'spline') AS spline, count(*) FILTER (WHERE kind = 'edge') AS edge,
       sum(span) - count(*) AS step
FROM k GROUP BY panel, series_id
"""

# ---- per-series analysis ---------------------------------------------------------------------

_PERIOD = "date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"

SERIES_MAX_SQL = _with(PANEL_CHAIN) + f"""
SELECT panel, series_id, max(value) AS max_value, max(date) AS last_date FROM daily WHERE {_PERIOD} GROUP BY ALL"""

SERIES_AVG_SQL = _with(PANEL_CHAIN) + f"""
SELECT panel, series_id, avg(value) AS avg_value, count(value) AS days FROM daily WHERE {_PERIOD} GROUP BY ALL"""

SERIES_MEDIAN_SQL = _with(PANEL_CHAIN) + f"""
SELECT panel, series_id, quantile_cont(value, 0.5) AS median_value FROM daily WHERE {_PERIOD} GROUP BY ALL"""

SERIES_CHANGE_SQL = _with(PANEL_CHAIN) + f"""
SELECT panel, series_id, date, value,
       value - lag(value) OVER w AS change,
       value - first_value(value) OVER w AS change_from_start
FROM daily WHERE date >= CAST({AS_OF} - INTERVAL 6 MONTH AS DATE)
WINDOW w AS (PARTITION BY panel, series_id ORDER BY date)"""

# Every daily series downsampled to months: the last day's value, the mean and the day count.
MONTHLY_SUMMARY_SQL = _with(PANEL_CHAIN) + """
SELECT panel, series_id, CAST(date_trunc('month', date) AS DATE) AS month, arg_max_null(value, date) AS last_value,
       avg(value) AS avg_value, CAST(count(*) AS INTEGER) AS days
FROM daily GROUP BY panel, series_id, date_trunc('month', date)"""

# Each daily row beside the same series' value twelve calendar months earlier.
YEAR_OVER_YEAR_CHANGE_SQL = _with(PANEL_CHAIN) + """
SELECT d.panel, d.series_id, d.date, d.value, p.value AS prior_value, d.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN (d.value / p.value - 1) * 100 END AS pct_change
FROM daily d LEFT JOIN daily p
  ON p.panel = d.panel AND p.series_id = d.series_id AND p.date = CAST(d.date - INTERVAL 12 MONTH AS DATE)"""

SORT_BY_DATE_SQL = _with(PANEL_CHAIN) + """
SELECT row_number() OVER (ORDER BY date) AS pos, date, value FROM daily WHERE series_id = 'DGS10'"""

TOP_K_SQL = _with(PANEL_CHAIN) + """
SELECT panel, series_id, CAST(rank AS INTEGER) AS rank, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY panel, series_id ORDER BY value ASC NULLS LAST, date) AS rank
  FROM daily WHERE date >= DATE '2026-01-01') WHERE rank <= 5"""

SERIES_STATS_BY_YEAR_SQL = _with(PANEL_CHAIN) + """
SELECT panel, series_id, CAST(year(date) AS INTEGER) AS year, count(*) AS days, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value, quantile_cont(value, 0.5) AS median_value
FROM daily GROUP BY ALL"""

JOIN_CYCLES_SQL = _with(PANEL_CHAIN, CYCLES_CTE) + """
SELECT d.panel, d.series_id, d.date, d.value, c.id AS cycle_id, c.phase
FROM daily d JOIN cycles c ON d.date >= c.start_date AND (c.end_date IS NULL OR d.date < c.end_date)"""

SERIES_AVG_BY_CYCLE_SQL = _with(PANEL_CHAIN, CYCLES_CTE) + """
SELECT d.panel, d.series_id, c.id AS cycle_id, c.phase, count(*) AS days, avg(d.value) AS avg_value
FROM daily d JOIN cycles c ON d.date >= c.start_date AND (c.end_date IS NULL OR d.date < c.end_date)
GROUP BY ALL"""

SELECT_SERIES_SQL = _with(PANEL_CHAIN, _wide_cte("yield_curve_prices", "w")) + "SELECT date, dgs2, dgs10 FROM w"

FILTER_PERIOD_SQL = _with(PANEL_CHAIN) + """
SELECT panel, series_id, date, value FROM daily WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"""

LATEST_ROWS_SQL = _with(PANEL_CHAIN) + """
SELECT panel, series_id, date, value FROM daily
WHERE (panel, date) IN (SELECT (panel, max(date)) FROM daily GROUP BY panel)"""

ROWS_AT_PHASE_BOUNDS_SQL = _with(PANEL_CHAIN, CYCLES_CTE) + """
SELECT series_id, date, value FROM daily
WHERE panel = 'economic_indicators'
  AND (date = (SELECT max(start_date) FROM cycles WHERE phase = 'Contraction')
       OR date = (SELECT max(end_date) FROM cycles WHERE phase = 'Contraction'))"""

# ---- cycles ----------------------------------------------------------------------------------

LOAD_CYCLES_SQL = _with(CYCLES_CTE) + "SELECT id, peak_month, trough_month, start_date, end_date, phase FROM cycles"

FILTER_PHASE_SQL = _with(CYCLES_CTE) + """
SELECT id, peak_month, trough_month, start_date, end_date, phase FROM cycles
WHERE phase = 'Expansion' AND start_date >= DATE '2000-01-01'"""

DURATION_DAYS_SQL = _with(CYCLES_CTE) + """
SELECT id, phase, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS days FROM cycles"""

PHASE_DURATIONS_SQL = _with(CYCLES_CTE) + """
SELECT phase, count(*) AS intervals, CAST(min(end_date - start_date) AS INTEGER) AS min_days,
       CAST(max(end_date - start_date) AS INTEGER) AS max_days, avg(end_date - start_date) AS mean_days
FROM cycles WHERE end_date IS NOT NULL GROUP BY phase"""

LONGEST_EXPANSIONS_SQL = _with(CYCLES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY end_date - start_date DESC NULLS LAST, start_date) AS INTEGER) AS rank,
       start_date, end_date
FROM cycles WHERE phase = 'Expansion' AND start_date >= DATE '2000-01-01'
QUALIFY rank <= 3"""

# ---- named questions -------------------------------------------------------------------------

_LAST_YEAR = "date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"


def _over(panel: str, select: str) -> str:
    return _with(PANEL_CHAIN, _wide_cte(panel, "w")) + select


MAX_UNEMPLOYMENT_LAST_YEAR_SQL = _over("economic_indicators", f"SELECT max(unrate) AS max_unrate FROM w WHERE {_LAST_YEAR}")

AVG_PRODUCTION_PREV_MONTH_SQL = _over(
    "production_data",
    "SELECT avg(ipn213111s) AS avg_ipn213111s FROM w WHERE date >= DATE '2026-05-01' AND date < DATE '2026-06-01'")

LOWEST_10Y_YIELDS_SQL = _over("yield_curve_prices", """
SELECT CAST(row_number() OVER (ORDER BY dgs10 ASC NULLS LAST, date) AS INTEGER) AS rank, dgs10
FROM w WHERE date >= DATE '2026-01-01' QUALIFY rank <= 5""")

INDICATORS_FOR_QUARTER_SQL = _over(
    "economic_indicators", "SELECT * FROM w WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'")

LATEST_SAUDI_PRODUCTION_SQL = _over(
    "production_data", "SELECT date, saungdpmombd FROM w WHERE date = (SELECT max(date) FROM w)")

UNEMPLOYMENT_AT_RECESSION_BOUNDS_SQL = _with(PANEL_CHAIN, _wide_cte("economic_indicators", "w"), CYCLES_CTE) + """
SELECT date, unrate FROM w
WHERE date = (SELECT max(start_date) FROM cycles WHERE phase = 'Contraction')
   OR date = (SELECT max(end_date) FROM cycles WHERE phase = 'Contraction')"""

AVG_PARTICIPATION_LAST_YEAR_SQL = _over(
    "economic_indicators", f"SELECT avg(civpart) AS avg_civpart FROM w WHERE {_LAST_YEAR}")

TWO_YEAR_YIELD_TRAILING_SQL = _over("yield_curve_prices", """
SELECT row_number() OVER (ORDER BY date) AS pos, date, dgs2 FROM w WHERE date >= DATE '2025-12-30'""")

MAX_QATAR_PRODUCTION_LAST_YEAR_SQL = _over(
    "production_data", f"SELECT max(qatngdpmombd) AS max_qatngdpmombd FROM w WHERE {_LAST_YEAR}")

MEDIAN_SHORT_RATES_SQL = _over("yield_curve_prices", """
SELECT tenor, median_value FROM (
  SELECT quantile_cont(dgs1mo, 0.5) AS dgs1mo, quantile_cont(dgs3mo, 0.5) AS dgs3mo,
         quantile_cont(dgs6mo, 0.5) AS dgs6mo, quantile_cont(dgs1, 0.5) AS dgs1
  FROM w WHERE date > DATE '2025-06-30' AND date <= DATE '2026-06-30'
) UNPIVOT INCLUDE NULLS (median_value FOR tenor IN (dgs1mo, dgs3mo, dgs6mo, dgs1))""")

YIELD_CURVE_OVER_CYCLE_SQL = _with(PANEL_CHAIN, _wide_cte("yield_curve_prices", "w"), CYCLES_CTE) + """
, c AS (SELECT start_date AS s, end_date AS ce FROM cycles WHERE phase = 'Contraction' ORDER BY start_date DESC LIMIT 1),
e AS (SELECT c.s, (SELECT CASE WHEN count(*) = 0 OR bool_or(x.end_date IS NULL) THEN NULL ELSE max(x.end_date) END
                   FROM cycles x WHERE x.phase = 'Expansion' AND x.start_date = c.ce) AS ee FROM c),
p AS (SELECT w.* FROM w, e WHERE w.date >= e.s AND (e.ee IS NULL OR w.date < e.ee))
SELECT tenor, avg_value FROM (
  SELECT avg(dgs1mo) AS dgs1mo, avg(dgs3mo) AS dgs3mo, avg(dgs6mo) AS dgs6mo, avg(dgs1) AS dgs1, avg(dgs2) AS dgs2,
         avg(dgs3) AS dgs3, avg(dgs5) AS dgs5, avg(dgs7) AS dgs7, avg(dgs10) AS dgs10, avg(dgs20) AS dgs20,
         avg(dgs30) AS dgs30 FROM p
) UNPIVOT INCLUDE NULLS (avg_value FOR tenor IN (dgs1mo, dgs3mo, dgs6mo, dgs1, dgs2, dgs3, dgs5, dgs7, dgs10, dgs20, dgs30))"""

# ---- retrieval and history -------------------------------------------------------------------

# Runs of consecutive days with the 10-year yield below the 2-year, and the first
# contraction starting on or after each run's first day.
YIELD_CURVE_INVERSIONS_SQL = _with(PANEL_CHAIN, _wide_cte("yield_curve_prices", "w"), CYCLES_CTE) + """
, inv AS (SELECT date, dgs10 - dgs2 AS spread FROM w WHERE dgs10 < dgs2),
runs AS (
  SELECT min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
         min(spread) AS min_spread, avg(spread) AS avg_spread
  FROM (SELECT date, spread, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS island FROM inv)
  GROUP BY island
),
linked AS (
  SELECT r.*, (SELECT min(c.start_date) FROM cycles c
               WHERE c.phase = 'Contraction' AND c.start_date >= r.start_date) AS next_contraction
  FROM runs r
)
SELECT start_date, end_date, days, min_spread, avg_spread, next_contraction,
       CAST(next_contraction - start_date AS INTEGER) AS lead_days
FROM linked"""


BUILD_EXAMPLES_CTE = r"""
corpus AS (
  SELECT example_id, q AS question, sql_query, embedding, versions FROM (
    SELECT *, trim(question) AS q, row_number() OVER (PARTITION BY trim(question) ORDER BY example_id DESC) AS rn,
           count(*) OVER (PARTITION BY trim(question)) AS versions
    FROM examples) WHERE rn = 1
)"""

BUILD_EXAMPLES_SQL = _with(BUILD_EXAMPLES_CTE) + "SELECT example_id, question, sql_query, embedding, versions FROM corpus"

EMBED_TEXT_HASHED_SQL = _with(BUILD_EXAMPLES_CTE) + r"""
, texts AS (
  SELECT 'example' AS source, example_id AS id, question AS t FROM corpus
  UNION ALL SELECT 'question', query_id, question FROM questions
),
tok AS (SELECT source, id, regexp_extract_all(lower(t), '[\p{L}\p{N}]+') AS toks FROM texts),
b AS (
  SELECT source, id, list_transform(toks, lambda x: CAST(('0x' || substr(md5(x), 1, 8))::UBIGINT % 32 AS INTEGER)) AS bk
  FROM tok
),
c AS (SELECT source, id, list_transform(range(32), lambda g: CAST(len(list_filter(bk, lambda y: y = g)) AS DOUBLE)) AS cnt FROM b)
SELECT source, id,
       CASE WHEN list_sum(cnt) > 0 THEN
         list_transform(cnt, lambda v: CAST(v / sqrt(list_sum(list_transform(cnt, lambda z: z * z))) AS FLOAT)) END AS embedding
FROM c
"""

NEAREST_EXAMPLES_SQL = _with(BUILD_EXAMPLES_CTE) + r"""
, q AS (SELECT query_id, embedding AS e FROM questions
        WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
c AS (SELECT example_id, embedding AS e FROM corpus
      WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
d AS (
  SELECT q.query_id, c.example_id,
         list_sum(list_transform(range(32), lambda i: (CAST(q.e[i + 1] AS DOUBLE) - CAST(c.e[i + 1] AS DOUBLE))
                                                * (CAST(q.e[i + 1] AS DOUBLE) - CAST(c.e[i + 1] AS DOUBLE)))) AS distance
  FROM q, c
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, example_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, example_id) AS rank FROM d) WHERE rank <= 4
"""

MESSAGES_CTE = r"""
msg AS (
  SELECT session_id, seq, ts, lower(trim(role)) AS role, text, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id, seq) AS rn FROM messages)
  WHERE rn = 1 AND lower(trim(role)) IN ('human', 'ai', 'system')
)"""

RUNS_CTE = r"""
g AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY session_id ORDER BY ts, seq)) AS gap FROM msg
),
r AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run FROM g
)"""

INGEST_MESSAGES_SQL = _with(MESSAGES_CTE) + "SELECT session_id, seq, ts, role, text, received_at FROM msg"

SESSION_ACTIVITY_SQL = _with(MESSAGES_CTE, RUNS_CTE) + r"""
SELECT session_id, count(*) AS messages, count(*) FILTER (WHERE role = 'human') AS human_messages,
       count(*) FILTER (WHERE role = 'ai') AS ai_messages, count(*) FILTER (WHERE role = 'system') AS system_messages,
       min(ts) AS first_ts, max(ts) AS last_ts, max(run) AS runs
FROM r GROUP BY session_id
"""

LIVE_HISTORY_CTE = r"""
qm AS (
  SELECT q.query_id, q.asked_at, m.*
  FROM questions q JOIN msg m ON m.session_id = q.session_id AND m.ts <= q.asked_at
  WHERE q.session_id IS NOT NULL
),
qg AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY query_id ORDER BY ts, seq)) AS gap FROM qm
),
qr AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY query_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run,
            max(ts) OVER (PARTITION BY query_id) AS last_ts
  FROM qg
),
held AS (
  SELECT * FROM qr
  WHERE run = (SELECT max(run) FROM qr x WHERE x.query_id = qr.query_id)
    AND epoch_us(asked_at) - epoch_us(last_ts) <= 600000000
)"""

LIVE_HISTORY_SQL = _with(MESSAGES_CTE, LIVE_HISTORY_CTE) + "SELECT query_id, session_id, seq, ts, role, text FROM held"

RENDER_HISTORY_SQL = _with(MESSAGES_CTE, LIVE_HISTORY_CTE) + r"""
SELECT query_id, any_value(session_id) AS session_id,
       string_agg(CASE role WHEN 'human' THEN 'Human: ' WHEN 'ai' THEN 'AI: ' ELSE 'System: ' END || coalesce(text, ''),
                  chr(10) ORDER BY ts, seq) AS chat_history,
       count(*) AS messages
FROM held GROUP BY query_id
"""

# The state at every month's first day, worked out anew from the rows loaded before it.
REAL_TIME_PANEL_SQL = f"""
WITH {CLEAN_CTE}, {CURRENT_CTE},
months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', {AS_OF}, INTERVAL 1 MONTH)) AS DATE) AS month),
known AS (
  SELECT m.month, c.series_id, c.obs_date, c.value,
         row_number() OVER (PARTITION BY m.month, c.series_id, c.obs_date
                            ORDER BY requested_at DESC, batch_id DESC, loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM months m JOIN clean c ON c.loaded_at < m.month
),
latest AS (
  SELECT month, series_id, max(obs_date) AS obs_date, arg_max(value, obs_date) AS known_value
  FROM known WHERE rn = 1 AND value IS NOT NULL GROUP BY month, series_id
)
SELECT l.month, l.series_id, l.obs_date, l.known_value, l.month - l.obs_date AS age_days, c.value AS final_value
FROM latest l JOIN current c USING (series_id, obs_date)
"""

LEADING_INDICATORS_SQL = f"""
WITH {CLEAN_CTE}, {CURRENT_CTE},
monthly AS (
  SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS month, arg_max(value, obs_date) AS value
  FROM current WHERE value IS NOT NULL AND obs_date <= {AS_OF} GROUP BY ALL
),
changes AS (
  SELECT a.series_id, a.month, a.value - b.value AS x
  FROM monthly a JOIN monthly b ON a.series_id = b.series_id AND b.month = a.month - INTERVAL 12 MONTH
),
pairs AS (
  SELECT t.series_id AS target, s.series_id, l.lag_months, count(*) AS months, corr(t.x, s.x) AS correlation
  FROM changes t CROSS JOIN range(13) l(lag_months)
  JOIN changes s ON s.month = t.month - to_months(CAST(l.lag_months AS INT)) AND s.series_id <> t.series_id
  WHERE t.series_id IN ({", ".join(f"'{t}'" for t in CORE_TICKERS)})
  GROUP BY ALL
  HAVING count(*) >= 24 AND min(t.x) < max(t.x) AND min(s.x) < max(s.x)
)
SELECT target, series_id, lag_months, months, correlation FROM pairs
QUALIFY row_number() OVER (PARTITION BY target, series_id ORDER BY abs(correlation) DESC, lag_months) = 1
"""
