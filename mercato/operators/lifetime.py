"""Probabilistic lifetime value: BG/NBD purchases with Gamma-Gamma spend
(Fader, Hardie and Lee, 2005; Fader and Hardie, 2013).

Spark computes each buyer's summary (x repeat purchase days, recency t_x and
age T, mean order value m) and compresses it to the distinct summaries with
their counts, which are all the likelihoods need. The fit is a Newton search:
each pass over the stored summaries evaluates the likelihood at a handful of
points at once, from which slope and curvature follow, and only those sums
reach the driver. Expected purchases are computed once per distinct summary
and joined back to the buyers.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.functions.columns import value_col
from mercato.session import checkpointed

HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


# ---------------------------------------------------------------- special functions
def log_gamma(z: np.ndarray) -> np.ndarray:
    """ln Gamma(z) for z > 0: shift to z >= 8, then Stirling's series."""
    z = np.asarray(z, dtype=float).copy()
    acc = np.zeros_like(z)
    for _ in range(8):
        small = z < 8
        acc -= np.where(small, np.log(np.where(small, z, 1.0)), 0.0)
        z = np.where(small, z + 1.0, z)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 / 1680)))
    return acc + (z - 0.5) * np.log(z) - z + HALF_LOG_2PI + series


def hyp2f1(a, b, c, z, max_terms: int = 20000, tol: float = 1e-15) -> np.ndarray:
    """Gauss's hypergeometric series 2F1(a, b; c; z) for 0 <= z < 1."""
    a, b, c, z = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, c, z))
    term = np.ones_like(z)
    total = np.ones_like(z)
    for j in range(max_terms):
        term = term * (a + j) * (b + j) / ((c + j) * (j + 1)) * z
        total = total + term
        if np.all(np.abs(term) <= tol * np.abs(total)):
            return total
    raise ArithmeticError(f"the hypergeometric series did not settle within {max_terms} terms")


# ---------------------------------------------------------------- likelihoods
def bgnbd_loglik(params, x, tx, T, w) -> float:
    r, alpha, a, b = params
    a1 = log_gamma(r + x) - log_gamma(np.full_like(x, r)) + r * math.log(alpha)
    a2 = log_gamma(np.full_like(x, a + b)) + log_gamma(b + x) - log_gamma(np.full_like(x, b)) - log_gamma(a + b + x)
    a3 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(x > 0, math.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + tx), -np.inf)
    top = np.maximum(a3, a4)
    ll = a1 + a2 + top + np.log(np.exp(a3 - top) + np.where(x > 0, np.exp(a4 - top), 0.0))
    return float(np.sum(w * ll))


def gamma_gamma_loglik(params, x, m, w) -> float:
    p, q, gamma = params
    px = p * x
    ll = (log_gamma(px + q) - log_gamma(px) - log_gamma(np.full_like(x, q)) + q * math.log(gamma)
          + (px - 1) * np.log(m) + px * np.log(x) - (px + q) * np.log(x * m + gamma))
    return float(np.sum(w * ll))


# ---------------------------------------------------------------- optimiser
def total_logliks(stats: DataFrame, cols: list[str], loglik, points: np.ndarray) -> np.ndarray:
    """The log-likelihood of all of ``stats`` at each of ``points``, in one pass."""

    def partial(frames):
        for frame in frames:
            arrays = [frame[c].to_numpy(dtype=float) for c in [*cols, "w"]]
            yield pd.DataFrame({"point": range(len(points)), "value": [loglik(p, *arrays) for p in points]})

    sums = stats.mapInPandas(partial, "point int, value double").groupBy("point").agg(F.sum("value").alias("value"))
    values = np.full(len(points), -np.inf)
    for row in sums.collect():
        values[row["point"]] = row["value"] if np.isfinite(row["value"]) else -np.inf
    return values


def maximise(evaluate, start, step: float = 1e-3, max_passes: int = 100, tol: float = 1e-9) -> np.ndarray:
    """The positive parameters with the greatest value of ``evaluate``, which
    takes an array of points. Works on their logarithms, between -15 and 15:
    where buyers hardly differ, the likelihood grows without end."""
    at, n = np.log(np.asarray(start, dtype=float)), len(start)
    unit = np.eye(n) * step
    pairs = [(i, j) for i in range(n) for j in range(i)]
    around = np.array([np.zeros(n), *unit, *-unit, *[unit[i] + unit[j] for i, j in pairs]])
    strides = 0.5 ** np.arange(12)
    for _ in range(max_passes // 2):
        values = evaluate(np.exp(at + around))
        if not np.isfinite(values).all():
            raise ArithmeticError(f"the likelihood is not finite near {np.exp(at)}")
        here, up, down = values[0], values[1 : n + 1], values[n + 1 : 2 * n + 1]
        slope = (up - down) / (2 * step)
        curve = np.diag((up - 2 * here + down) / step**2)
        for (i, j), both in zip(pairs, values[2 * n + 1 :]):
            curve[i, j] = curve[j, i] = (both - up[i] - up[j] + here) / step**2
        # Uphill also where the surface is not concave; no step beyond a factor of about 7.
        sizes, directions = np.linalg.eigh(curve)
        ascent = directions @ ((directions.T @ slope) / np.maximum(np.abs(sizes), 1e-6 * np.abs(sizes).max() + 1e-12))
        ascent *= min(1.0, 2.0 / max(np.abs(ascent).max(), 1e-300))
        steps = np.clip(at + strides[:, None] * ascent, -15, 15)
        tried = evaluate(np.exp(steps))
        best = int(np.argmax(tried))
        if tried[best] > here:
            at = steps[best]
        if tried[best] - here <= tol * (1 + abs(here)):
            return np.exp(at)
    raise ArithmeticError(f"no maximum of the likelihood within {max_passes} passes")


# ---------------------------------------------------------------- Spark side
def buyer_summaries(enriched_orders: DataFrame, anchor: dt.date | Column) -> DataFrame:
    """Per buyer: x (distinct purchase days - 1), t_x, T and mean order value."""
    return enriched_orders.groupBy("customer_unique_id").agg(
        F.nullif(F.count_distinct("order_date") - 1, F.lit(-1)).cast("int").alias("x"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("tx"),
        F.datediff(value_col(anchor), F.min("order_date")).alias("T"),
        F.avg(F.col("total_payment_value").cast("double")).alias("m"),
    )


def _fit(summaries: DataFrame, cols: list[str], loglik, start: list[float]) -> np.ndarray | None:
    """The parameters that maximise ``loglik`` over ``summaries``; None without any."""
    stats = checkpointed(summaries.groupBy(*cols).agg(F.count(F.lit(1)).alias("w")))
    if stats.isEmpty():
        return None
    return maximise(lambda points: total_logliks(stats, cols, loglik, points), start)


def fit_bgnbd(summaries: DataFrame) -> np.ndarray | None:
    """r, alpha, a and b over the buyers with a dated order."""
    return _fit(summaries.where("x >= 0 AND T IS NOT NULL"), ["x", "tx", "T"], bgnbd_loglik, [1.0, 10.0, 1.0, 1.0])


def fit_gamma_gamma(summaries: DataFrame) -> np.ndarray | None:
    """p, q and gamma over the repeat buyers with a positive mean order value."""
    return _fit(summaries.where("x > 0 AND m > 0"), ["x", "m"], gamma_gamma_loglik, [1.0, 2.0, 10.0])


def expected_purchases(params, horizon: float, x, tx, T) -> np.ndarray:
    """Conditional expected purchases in the next ``horizon`` days."""
    r, alpha, a, b = params
    x, tx, T = (np.asarray(v, dtype=float) for v in (x, tx, T))
    z = horizon / (alpha + T + horizon)
    f21 = hyp2f1(r + x, b + x, a + b + x - 1, z)
    numerator = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + horizon)) ** (r + x) * f21)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = np.where(x > 0, a / np.maximum(b + x - 1, 1e-300) * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
    return numerator / (1 + tail)


def bgnbd_clv(enriched_orders: DataFrame, anchor: dt.date | Column, horizon_days: int = 365) -> DataFrame:
    """Per buyer: frequency, recency and age in days, expected purchases over
    ``horizon_days``, expected mean order value and their product.

    Buyers without a dated order keep a row with NULLs."""
    summaries = checkpointed(buyer_summaries(enriched_orders, anchor))
    purchase_model, spend_model = fit_bgnbd(summaries), fit_gamma_gamma(summaries)
    horizon = float(horizon_days)

    @pandas_udf("double")
    def purchases(x: pd.Series, tx: pd.Series, t: pd.Series) -> pd.Series:
        return pd.Series(expected_purchases(purchase_model, horizon, x.to_numpy(), tx.to_numpy(), t.to_numpy()))

    dated = summaries.where("T IS NOT NULL").select("x", "tx", "T").distinct()
    scored = dated.withColumn("expected_purchases", purchases("x", "tx", "T"))
    spend = F.lit(None).cast("double")
    if spend_model is not None:
        p, q, gamma = map(float, spend_model)
        population_mean = p * gamma / (q - 1) if q > 1 else None
        repeat = (F.col("m") * F.col("x") + gamma) * p / (F.col("x") * p + q - 1)
        spend = F.when(F.col("x") > 0, repeat).when(F.col("x") == 0, F.lit(population_mean).cast("double"))
    return summaries.join(scored, ["x", "tx", "T"], "left").select(
        "customer_unique_id",
        F.col("x").alias("frequency"),
        F.col("tx").alias("recency_days"),
        F.col("T").alias("age_days"),
        "expected_purchases",
        spend.alias("expected_avg_value"),
        (F.col("expected_purchases") * spend).alias("predicted_value"),
    )
