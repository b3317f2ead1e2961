"""Column expressions for seasonal regression: features, keyed split, closed-form OLS.

Least squares with two features needs no iterative solver.  One grouped
aggregate yields the means, population variances and covariances, and the
coefficients follow from Cramer's rule on the 2x2 covariance system:

    det = var(x1) var(x2) - cov(x1, x2)^2
    a   = (cov(x1, y) var(x2) - cov(x2, y) cov(x1, x2)) / det
    b   = (cov(x2, y) var(x1) - cov(x1, y) cov(x1, x2)) / det
    c   = mean(y) - a mean(x1) - b mean(x2)

so fitting every group at once is one shuffle, whatever the number of groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per cycle of the yearly harmonic (also in leap years).
YEAR_DAYS = 365
# Harmonic fits are singular when the (sin, cos) covariance determinant is this small.
SINGULAR_DET = 1e-14
# Share of keys, in percent, that go to the test side of a keyed split.
TEST_PERCENT = 20


def day_of_year(date: Column) -> Column:
    return F.dayofyear(date)


def yearly_angle(doy: Column) -> Column:
    return F.lit(2 * math.pi) * doy / F.lit(YEAR_DAYS)


def seasonal_columns(date: Column) -> dict[str, Column]:
    """``doy``, ``doy_sq``, ``sin_doy`` and ``cos_doy`` for a date column."""
    doy = day_of_year(date)
    t = yearly_angle(doy)
    return {"doy": doy, "doy_sq": doy * doy, "sin_doy": F.sin(t), "cos_doy": F.cos(t)}


def hash_bucket(*parts: Column) -> Column:
    """0..99 from the first 8 hex digits of the MD5 of ``parts`` joined by ``|``.

    Depends only on the row's own key, so a split never changes with
    partitioning, order or reruns, and other engines can reproduce it.
    """
    digest = F.md5(F.concat_ws("|", *parts))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def is_test_row(*parts: Column) -> Column:
    return hash_bucket(*parts) < TEST_PERCENT


def ols_moments(y: Column, x1: Column, x2: Column, prefix: str = "") -> list[Column]:
    """Aggregates for :func:`ols_coefficients`: count, means, variances, covariances."""
    return [
        F.count(y).alias(f"{prefix}rows"),
        F.avg(y).alias(f"{prefix}m_y"),
        F.avg(x1).alias(f"{prefix}m_1"),
        F.avg(x2).alias(f"{prefix}m_2"),
        F.var_pop(x1).alias(f"{prefix}v_1"),
        F.var_pop(x2).alias(f"{prefix}v_2"),
        F.covar_pop(x1, x2).alias(f"{prefix}c_12"),
        F.covar_pop(x1, y).alias(f"{prefix}c_1y"),
        F.covar_pop(x2, y).alias(f"{prefix}c_2y"),
    ]


def ols_determinant(prefix: str = "") -> Column:
    v1, v2, c12 = F.col(f"{prefix}v_1"), F.col(f"{prefix}v_2"), F.col(f"{prefix}c_12")
    return v1 * v2 - c12 * c12


def ols_coefficients(ok: Column | None = None, prefix: str = "") -> tuple[Column, Column, Column]:
    """``(intercept, a, b)`` from the moment columns; NULL where ``ok`` is false.

    ``ok`` defaults to a non-zero determinant.
    """
    col = {n: F.col(f"{prefix}{n}") for n in ("m_y", "m_1", "m_2", "v_1", "v_2", "c_12", "c_1y", "c_2y")}
    det = ols_determinant(prefix)
    a = (col["c_1y"] * col["v_2"] - col["c_2y"] * col["c_12"]) / det
    b = (col["c_2y"] * col["v_1"] - col["c_1y"] * col["c_12"]) / det
    intercept = col["m_y"] - a * col["m_1"] - b * col["m_2"]
    if ok is None:
        ok = det != 0
    return F.when(ok, intercept), F.when(ok, a), F.when(ok, b)


def harmonic_ok(prefix: str = "") -> Column:
    """A harmonic fit is usable unless its (sin, cos) determinant is at most :data:`SINGULAR_DET`."""
    return ols_determinant(prefix) > SINGULAR_DET
