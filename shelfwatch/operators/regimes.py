"""Sequential t-test detection of regime shifts (Rodionov 2004) for one series.

Runs inside `applyInPandas`: each call sees one series (one value per year).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from shelfwatch.operators.series import t_two_sided_p

SHIFT_SCHEMA = ("pass string, year int, direction string, mean_before double, "
                "mean_after double, rsi double")


def t_critical(p: float, df: int) -> float:
    """Two-sided critical t for significance p, by bisection on the p-value."""
    lo, hi = 0.0, 1000.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_two_sided_p(np.array([mid]), np.array([float(df)]))[0] > p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def stars_shifts(x: np.ndarray, cutoff: int, p: float) -> list[tuple[int, float, float, float]]:
    """Indices where a new regime starts, with means before/after and the RSI."""
    n = len(x)
    if n <= cutoff or cutoff < 2:
        return []
    windows = [np.var(x[i:i + cutoff], ddof=1) for i in range(n - cutoff + 1)]
    sigma2 = float(np.mean(windows))
    if sigma2 <= 0 or not math.isfinite(sigma2):
        return []
    diff = t_critical(p, 2 * cutoff - 2) * math.sqrt(2 * sigma2 / cutoff)
    start, mean = 0, float(np.mean(x[:cutoff]))
    out = []
    i = cutoff
    while i < n:
        up, down = mean + diff, mean - diff
        if x[i] > up or x[i] < down:
            level = up if x[i] > up else down
            sign = 1.0 if x[i] > up else -1.0
            rsi, shifted = 0.0, True
            for j in range(i, min(i + cutoff, n)):
                rsi += sign * (x[j] - level) / (cutoff * math.sqrt(sigma2))
                if rsi < 0:
                    shifted = False
                    break
            if shifted:
                after = float(np.mean(x[i:min(i + cutoff, n)]))
                out.append((i, mean, after, rsi))
                start, mean = i, after
                i += 1
                continue
        mean = float(np.mean(x[start:min(max(i + 1, start + cutoff), n)]))
        i += 1
    return out


def detect_shifts_frame(pdf: pd.DataFrame, keys: list[str], cutoff: int, p: float) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["value"]).sort_values("year")
    years = pdf["year"].to_numpy()
    x = pdf["value"].to_numpy(dtype=float)
    rows = []
    for direction, xs, ys in (("forward", x, years), ("backward", x[::-1], years[::-1])):
        for i, before, after, rsi in stars_shifts(xs, cutoff, p):
            if direction == "backward":
                # Read backwards, what comes first is later: report means in the order of time.
                i, before, after = i - 1, after, before
            rows.append({"pass": direction, "year": int(ys[i]),
                         "direction": "up" if after > before else "down",
                         "mean_before": before, "mean_after": after, "rsi": rsi})
    out = pd.DataFrame(rows, columns=["pass", "year", "direction", "mean_before", "mean_after", "rsi"])
    for k in keys:
        out.insert(0, k, pdf[k].iloc[0] if len(pdf) else None)
    return out[[*keys, "pass", "year", "direction", "mean_before", "mean_after", "rsi"]]
