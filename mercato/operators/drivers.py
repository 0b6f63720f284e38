"""What about a first order makes buyers come back: a logistic regression of
repeat purchase on yes-or-no features of the first order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import value_col

FEATURES = ("undelivered", "late", "low_score", "no_review", "voucher", "instalments", "high_value")
DAYS_TO_RETURN = 180
HIGH_VALUE = 100
PENALTY = 0.00005


def first_orders(order_facts: DataFrame, payments: DataFrame, anchor: Column) -> DataFrame:
    """One row per buyer whose first order is old enough to judge: the
    :data:`FEATURES` of that order, and whether the buyer ``returned`` with an
    order on a later day within :data:`DAYS_TO_RETURN` days.

    ``order_facts`` needs ``customer_unique_id``. Orders without a date don't count.
    """
    dated = order_facts.where("customer_unique_id IS NOT NULL AND order_date IS NOT NULL")
    first = F.min(F.struct(
        "order_date", "order_id", "delivery_days", "is_on_time_delivery", "review_score", "total_payment_value"
    ))
    # The second order day is the smallest day above the first; a buyer's days are few, their orders may not be.
    days = dated.groupBy("customer_unique_id", "order_date").agg(first.alias("first"))
    second = F.get(F.sort_array(F.collect_list("order_date")), 1)
    buyers = days.groupBy("customer_unique_id").agg(F.min("first").alias("first"), second.alias("second"))
    buyers = buyers.where(F.datediff(value_col(anchor), "first.order_date") >= DAYS_TO_RETURN)
    paid = payments.groupBy("order_id").agg(
        F.bool_or(F.col("payment_type") == "voucher").alias("voucher"),
        F.bool_or(F.col("payment_installments") > 1).alias("instalments"),
    )
    undelivered = F.col("first.delivery_days").isNull()
    features = {
        "undelivered": undelivered,
        "late": ~undelivered & ~F.col("first.is_on_time_delivery"),
        "low_score": F.col("first.review_score") < 3,
        "no_review": F.col("first.review_score").isNull(),
        "voucher": F.col("voucher"),
        "instalments": F.col("instalments"),
        "high_value": F.col("first.total_payment_value") >= HIGH_VALUE,
    }
    returned = F.datediff("second", "first.order_date") <= DAYS_TO_RETURN
    return buyers.join(paid, F.col("first.order_id") == paid.order_id, "left").select(
        *[F.coalesce(features[name], F.lit(False)).alias(name) for name in FEATURES],
        F.coalesce(returned, F.lit(False)).alias("returned"),
    )


def fit_logistic(patterns: np.ndarray, people: np.ndarray, returned: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Intercept and coefficients that minimise the mean log loss plus
    ``penalty`` times the sum of squared coefficients, by Newton steps that are
    halved until the loss falls. One row of ``patterns`` stands for many people."""
    x = np.column_stack([np.ones(len(patterns)), patterns]).astype(float)
    share, total = returned / people, people.sum()
    weight = np.full(x.shape[1], 2 * penalty)
    weight[0] = 0.0

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return (people * (np.logaddexp(0, z) - share * z)).sum() / total + (weight * b * b).sum() / 2

    b = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (people * (p - share)) / total + weight * b
        curve = (x * (people * p * (1 - p))[:, None]).T @ x / total + np.diag(weight)
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        while loss(b - step) > loss(b) and np.abs(step).max() > 1e-12:
            step = step / 2
        b = b - step
        if np.abs(step).max() < 1e-10:
            return b
    raise ArithmeticError("the regression did not settle")


def purchase_drivers(buyers: DataFrame) -> DataFrame:
    """Per feature, and for the ``intercept``: buyers with it, those who
    returned, its coefficient and odds ratio.

    Yes-or-no features have few combinations, so one aggregate holds all that
    the regression needs, however many buyers there are. If nobody or everybody
    returned, coefficients are NULL.
    """
    groups = buyers.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("returned")).alias("returned")).collect()
    patterns = np.array([[g[name] for name in FEATURES] for g in groups], bool).reshape(-1, len(FEATURES))
    people, returned = (np.array([g[c] for g in groups], float) for c in ("people", "returned"))
    names, having = ("intercept", *FEATURES), np.column_stack([np.ones(len(groups), bool), patterns])
    fitted = fit_logistic(patterns, people, returned).tolist() if 0 < returned.sum() < people.sum() else [None] * len(names)
    rows = [
        (name, int(people[with_it].sum()), int(returned[with_it].sum()), b, None if b is None else float(np.exp(b)))
        for name, with_it, b in zip(names, having.T, fitted)
    ]
    return buyers.sparkSession.createDataFrame(
        rows, "feature string, buyers bigint, returned_buyers bigint, coefficient double, odds_ratio double"
    )
