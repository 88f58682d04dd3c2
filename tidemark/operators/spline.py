"""Quadratic spline fill of one series, run per group inside Spark tasks.

The spline is the piecewise quadratic, continuously differentiable curve
through all observed points whose pieces join at the midpoints between
consecutive points, except the first and last midpoints, so three points give
one parabola.  With ``c[i]`` the half second derivative on the piece around
point ``i``, continuity of the first derivative at the knots gives the
tridiagonal system

    h[i-1] c[i-1] + 3 (h[i-1] + h[i]) c[i] + h[i] c[i+1] = 4 (d[i] - d[i-1]),  i = 1 .. n-2
    c[0] = c[1],  c[n-1] = c[n-2]

where ``h`` are the gaps between points and ``d`` the slopes between them.  It
is solved in O(n) with the Thomas algorithm.
"""

from __future__ import annotations

import numpy as np


def spline_coefficients(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Solve for ``c`` (length n) given n >= 3 strictly increasing points."""
    h = np.diff(x)
    d = np.diff(y) / h
    diag = 3.0 * (h[:-1] + h[1:])
    # c[0] = c[1] and c[n-1] = c[n-2] fold into the first and last rows.
    diag[0] += h[0]
    diag[-1] += h[-1]
    # Thomas algorithm: forward sweep, then back substitution.  Each step needs the one before it, and Python computes
    # with single floats several times faster than NumPy does.
    cp, dp, before_c, before_d = [], [], 0.0, 0.0
    for low, mid, up, right in zip(h[:-1].tolist(), diag.tolist(), h[1:].tolist(), (4.0 * np.diff(d)).tolist()):
        denom = mid - low * before_c
        before_c, before_d = up / denom, (right - low * before_d) / denom
        cp.append(before_c)
        dp.append(before_d)
    inner = [dp[-1]]
    for c, r in zip(cp[-2::-1], dp[-2::-1]):
        inner.append(r - c * inner[-1])
    inner.reverse()
    return np.concatenate(([inner[0]], inner, [inner[-1]]))


def spline_eval(x: np.ndarray, y: np.ndarray, c: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Evaluate the spline at ``z`` (all within [x[0], x[-1]])."""
    h = np.diff(x)
    d = np.diff(y) / h
    i = np.clip(np.searchsorted(x, z, side="right") - 1, 0, len(x) - 2)
    u = z - x[i]
    v = z - x[i + 1]
    left = y[i] + (d[i] - h[i] * (3.0 * c[i] + c[i + 1]) / 4.0) * u + c[i] * u * u
    right = y[i + 1] + (d[i] + h[i] * (c[i] + 3.0 * c[i + 1]) / 4.0) * v + c[i + 1] * v * v
    return np.where(u <= h[i] / 2.0, left, right)


def fill_edges(y: np.ndarray) -> np.ndarray:
    """Give each NaN entry the next observed value or, after the last one, that."""
    seen = np.flatnonzero(~np.isnan(y))
    return y[seen[np.minimum(np.searchsorted(seen, np.arange(len(y))), len(seen) - 1)]] if len(seen) else y


def fill_interior(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fill NaN entries strictly between the first and last observed point.

    ``x`` must be sorted and unique.  Fewer than three observed points leave
    the series unchanged; observed values are never altered; nothing outside
    the observed range is extrapolated.
    """
    out = y.astype(float).copy()
    seen = ~np.isnan(out)
    if seen.sum() < 3:
        return out
    xs, ys = x[seen].astype(float), out[seen]
    gaps = ~seen & (x > xs[0]) & (x < xs[-1])
    if gaps.any():
        c = spline_coefficients(xs, ys)
        out[gaps] = spline_eval(xs, ys, c, x[gaps].astype(float))
    return out
