"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(num, den) -> Column:
    """num / den with IEEE results for a zero denominator (±inf, NaN for 0/0).

    Spark's ANSI mode raises on division by zero; survey arithmetic instead
    needs the non-finite value so a later step can repair or reject it.
    """
    n, d = col(num), col(den)
    return (F.when(d != 0, n / d)
            .when(n > 0, F.lit(INF))
            .when(n < 0, F.lit(-INF))
            .when(n == 0, F.lit(float("nan"))))


def is_finite(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def safe_div(num, den) -> Column:
    """num / den, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num), F.when(col(den) != 0, col(den)))


def trimmed_stratum_int(c="stratum") -> Column:
    """Stratum text without surrounding spaces, read as an integer (NULL if not one)."""
    return F.expr(f"try_cast(trim({c}) AS INT)") if isinstance(c, str) else \
        F.trim(c).try_cast("int")


def in_ranges(c: Column, values) -> Column:
    """Membership in a set of integers, written as a few BETWEEN ranges."""
    vals = sorted(set(values))
    runs, start, prev = [], vals[0], vals[0]
    for v in vals[1:]:
        if v != prev + 1:
            runs.append((start, prev))
            start = v
        prev = v
    runs.append((start, prev))
    return reduce(lambda a, b: a | b, [c.between(lo, hi) for lo, hi in runs])


def nafo_area(stratum: Column, divisions=None) -> Column:
    """NAFO division of a survey stratum number; NULL for strata in none."""
    divisions = divisions or K.DIVISION_STRATA
    expr = None
    for div, strata in divisions.items():
        cond = in_ranges(stratum, strata)
        expr = F.when(cond, F.lit(div)) if expr is None else expr.when(cond, F.lit(div))
    return expr


def area_at_scale(stratum: Column, scale: str, divisions=None, regions=None) -> Column:
    """Area label of a stratum at one spatial scale (strat, nafo, esswss, shelf)."""
    regions = regions or K.DIVISION_REGION
    div = nafo_area(stratum, divisions)
    if scale == "strat":
        return stratum.cast("string")
    if scale == "nafo":
        return div
    if scale == "esswss":
        return reduce(lambda e, kv: e.when(div == kv[0], F.lit(kv[1])),
                      list(regions.items())[1:],
                      F.when(div == list(regions)[0], F.lit(list(regions.values())[0])))
    if scale == "shelf":
        return F.when(div.isNotNull(), F.lit(K.SHELF))
    raise ValueError(f"unknown scale {scale!r}")


def scale_areas(stratum: Column, scales=K.AREA_SCALES) -> Column:
    """Array of (scale, area) structs, one per scale; explode it to label rows."""
    return F.array(*[F.struct(F.lit(s).alias("scale"), area_at_scale(stratum, s).alias("area"))
                     for s in scales])


def signif(c, digits: int) -> Column:
    """Round to `digits` significant digits, half away from zero in decimal.

    Spark's `round` takes a constant scale, so the value is printed in
    scientific notation with digits-1 decimals and parsed back.
    """
    c = col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(
        F.format_string(f"%.{digits - 1}e", c).cast("double"))


def logistic_coefficients(group: Column, groups=None) -> list[Column]:
    """Coefficients (a, b, g) of a group's logistic catchability (NULL for other groups)."""
    groups = groups or K.CATCHABILITY_GROUPS
    return [F.coalesce(*[F.when(group == name, F.lit(found[k])) for name, found in groups.items()]) for k in range(3)]


def logistic_q(a: Column, b: Column, g: Column, length: Column, len_corr: Column) -> Column:
    """Catchability at length from logistic coefficients."""
    return g / (F.lit(1.0) + F.exp(-(a + b * length * len_corr)))


def vessel_factor(mission: Column, species: Column, length: Column | None = None,
                  factors=K.VESSEL_FACTORS) -> Column:
    """Fishing-power factor of the vessel that made a tow; 1 when none applies."""
    prefix = F.substring(mission, 1, 3)
    expr = None
    for prefixes, spp, max_len, f in factors:
        cond = prefix.isin(*prefixes) & species.isin(*spp)
        if max_len is not None:
            if length is None:
                continue
            cond = cond & (length <= max_len)
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return F.lit(1.0) if expr is None else expr.otherwise(F.lit(1.0))


def log2(c) -> Column:
    return F.log(2.0, col(c))


def normal_pdf(z: Column) -> Column:
    return F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))


def utc_date(timestamp: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
