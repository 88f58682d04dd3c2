"""The quadratic spline: golden values, exactness on parabolas, smoothness, and no extrapolation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.spline import fill_edges, fill_interior, spline_coefficients, spline_eval
from tidemark.operators.timeseries import _prepare_group


def test_golden_values():
    x = np.arange(9.0)
    y = np.array([1, np.nan, 4, np.nan, np.nan, 2, np.nan, 5, 3.0])
    out = fill_interior(x, y)
    assert np.allclose(out[[1, 3, 6]], [3.172798, 3.481605, 3.830546], atol=1e-6)
    assert np.array_equal(out[~np.isnan(y)], y[~np.isnan(y)])


def test_three_points_give_one_parabola():
    x = np.array([0.0, 2.0, 3.0, 7.0])
    y = np.array([1.0, np.nan, 10.0, 50.0])
    # the parabola through (0,1), (3,10), (7,50)
    a = np.polyfit([0, 3, 7], [1, 10, 50], 2)
    assert abs(fill_interior(x, y)[1] - np.polyval(a, 2.0)) < 1e-9


def test_fewer_than_three_points_unchanged():
    x = np.arange(5.0)
    y = np.array([np.nan, 1.0, np.nan, 2.0, np.nan])
    assert np.array_equal(fill_interior(x, y), y, equal_nan=True)


def test_matches_dense_solve():
    rng = np.random.default_rng(7)
    for _ in range(20):
        n = int(rng.integers(3, 40))
        xs = np.cumsum(rng.integers(1, 9, n)).astype(float)
        ys = rng.normal(size=n)
        h, d = np.diff(xs), np.diff(ys) / np.diff(xs)
        a = np.zeros((n, n))
        b = np.zeros(n)
        a[0, :2] = [1, -1]
        a[-1, -2:] = [-1, 1]
        for i in range(1, n - 1):
            a[i, i - 1:i + 2] = [h[i - 1], 3 * (h[i - 1] + h[i]), h[i]]
            b[i] = 4 * (d[i] - d[i - 1])
        assert np.allclose(np.linalg.solve(a, b), spline_coefficients(xs, ys), atol=1e-10)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.floats(-100, 100)), min_size=3, max_size=25))
def test_interpolates_and_is_continuously_differentiable(points):
    xs = np.cumsum([p[0] for p in points]).astype(float)
    ys = np.array([p[1] for p in points])
    c = spline_coefficients(xs, ys)
    assert np.allclose(spline_eval(xs, ys, c, xs), ys, atol=1e-6 * (1 + np.abs(ys).max()))
    # value and slope agree on both sides of every interior knot (midpoints, except the outer two)
    knots = (xs[1:-2] + xs[2:-1]) / 2
    eps = 1e-6
    if len(knots):
        left, right = spline_eval(xs, ys, c, knots - eps), spline_eval(xs, ys, c, knots + eps)
        scale = 1 + np.abs(ys).max()
        assert np.allclose(left, right, atol=1e-3 * scale)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-50, 50)), min_size=1, max_size=30))
def test_observed_values_kept_and_edges_untouched(values):
    y = np.array([np.nan if v is None else v for v in values], dtype=float)
    x = np.arange(len(y), dtype=float)
    out = fill_interior(x, y)
    seen = ~np.isnan(y)
    assert np.array_equal(out[seen], y[seen])
    if seen.any():
        first, last = np.flatnonzero(seen)[[0, -1]]
        assert np.isnan(out[:first]).all() and np.isnan(out[last + 1:]).all()


def test_edges_take_the_next_or_else_the_last_value():
    n = np.nan
    assert fill_edges(np.array([n, n, 1, n, 2, n])).tolist() == [1, 1, 1, 2, 2, 2]
    assert np.isnan(fill_edges(np.array([n, n]))).all() and not len(fill_edges(np.zeros(0)))


def test_a_prepared_series_keeps_its_arrow_types():
    dates = pa.array([3, 0, 1], pa.int32()).cast(pa.date32())
    rows = pa.table({"panel": ["p"] * 3, "series_id": ["s"] * 3, "date": dates, "value": pa.array([None, None, 5.0])})
    found = _prepare_group(rows)
    assert found["value"].to_pylist() == [5.0] * 3 and found["next_date"].cast(pa.int32()).to_pylist() == [1, 3, None]
    assert found.schema.field("date").type == found.schema.field("next_date").type == pa.date32()
