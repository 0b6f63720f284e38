"""BG/NBD and Gamma-Gamma: the fit beats the true parameters' likelihood on
simulated data, and the forecast formula agrees with simulation."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np

from mercato.operators import lifetime


def simulate_bgnbd(n, r, alpha, a, b, T, rng):
    """Purchase days per customer from the BG/NBD process (made-up buyers)."""
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    x = np.zeros(n)
    tx = np.zeros(n)
    for i in range(n):
        t = 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > T[i]:
                break
            x[i] += 1
            tx[i] = t
            if rng.random() < p[i]:
                break
    return x, tx


def test_log_gamma_and_series():
    z = np.array([0.05, 0.7, 1.0, 3.3, 9.0, 120.5])
    assert np.allclose(lifetime.log_gamma(z), [math.lgamma(v) for v in z], atol=1e-10)
    assert abs(lifetime.hyp2f1(1, 1, 2, 0.3) - (-math.log(0.7) / 0.3)) < 1e-12


def test_fit_beats_true_parameters(spark):
    rng = np.random.default_rng(7)
    n = 1500
    truth = (0.6, 40.0, 0.9, 3.0)
    T = rng.uniform(30, 700, n)
    x, tx = simulate_bgnbd(n, *truth, T=T, rng=rng)
    summaries = spark.createDataFrame(
        [(f"c{i}", int(x[i]), float(tx[i]), float(T[i]), 50.0) for i in range(n)],
        "customer_unique_id string, x int, tx double, T double, m double",
    )
    fitted = lifetime.fit_bgnbd(summaries)
    w = np.ones(n)
    assert lifetime.bgnbd_loglik(fitted, x, tx, T, w) >= lifetime.bgnbd_loglik(truth, x, tx, T, w) - 1e-6
    assert abs(fitted[0] - truth[0]) / truth[0] < 0.5


def test_likelihood_sums_match_numpy(spark):
    rows = [(0, 0.0, 10.0, 3), (2, 30.0, 90.0, 1), (5, 200.0, 400.0, 2)]
    df = spark.createDataFrame(rows, "x int, tx double, T double, w long").repartition(3)
    points = np.array([(0.7, 25.0, 1.3, 2.2), (1.0, 10.0, 1.0, 1.0)])
    got = lifetime.total_logliks(df, ["x", "tx", "T"], lifetime.bgnbd_loglik, points)
    arr = np.array(rows, dtype=float)
    assert np.allclose(got, [lifetime.bgnbd_loglik(p, *arr.T) for p in points], atol=1e-9)


def test_maximum_of_a_curved_ridge():
    def value(points):
        u, v = np.log(points).T
        return -((1 - u) ** 2) - 20 * (v - u**2) ** 2

    assert np.allclose(np.log(lifetime.maximise(value, [0.3, 2.0])), [1, 1], atol=0.02)


def test_buyers_without_dates_keep_a_row_without_forecast(spark):
    day = lambda d: dt.date(2018, 1, 1) + dt.timedelta(days=d)
    rng = np.random.default_rng(5)
    rows = []
    for i, bought in enumerate(rng.gamma(0.7, 4.0, 300)):  # buyers differ in how often they buy
        value = rng.gamma(5, 10)
        rows += [(f"c{i}", day(int(d)), Decimal(round(value * rng.uniform(0.6, 1.4)) + 1)) for d in rng.uniform(0, 300, int(bought) + 1)]
    rows += [("no date", None, Decimal(5)), ("no date", None, None), ("part", None, Decimal(7)), ("part", day(9), Decimal(7))]
    orders = spark.createDataFrame(rows, "customer_unique_id string, order_date date, total_payment_value decimal(20,2)")
    found = {r.customer_unique_id: r for r in lifetime.bgnbd_clv(orders, day(320)).collect()}
    assert len(found) == 302
    assert tuple(found.pop("no date"))[1:] == (None,) * 6
    assert all(math.isfinite(v) for r in found.values() for v in tuple(r)[1:])
    assert (found["part"].frequency, found["part"].age_days) == (0, 311)


def test_expected_purchases_matches_simulation():
    rng = np.random.default_rng(3)
    r, alpha, a, b = 0.8, 30.0, 1.5, 4.0
    horizon = 365.0
    n = 40000
    # A new customer (x = 0, t_x = 0, T = 0): simulate purchases over the horizon.
    x, _ = simulate_bgnbd(n, r, alpha, a, b, np.full(n, horizon), rng)
    formula = lifetime.expected_purchases((r, alpha, a, b), horizon, [0.0], [0.0], [0.0])[0]
    assert abs(x.mean() - formula) / formula < 0.03


def test_gamma_gamma_fit_beats_truth(spark):
    rng = np.random.default_rng(11)
    p, q, gamma = 4.0, 3.0, 20.0
    n = 1500
    freq = rng.integers(1, 6, n)
    nu = rng.gamma(q, 1.0 / gamma, n)
    m = np.array([rng.gamma(p, 1.0 / nu[i], freq[i]).mean() for i in range(n)])
    summaries = spark.createDataFrame(
        [(f"c{i}", int(freq[i]), 0.0, 0.0, float(m[i])) for i in range(n)],
        "customer_unique_id string, x int, tx double, T double, m double",
    )
    fitted = lifetime.fit_gamma_gamma(summaries)
    w = np.ones(n)
    assert lifetime.gamma_gamma_loglik(fitted, freq.astype(float), m, w) >= \
        lifetime.gamma_gamma_loglik((p, q, gamma), freq.astype(float), m, w) - 1e-6
