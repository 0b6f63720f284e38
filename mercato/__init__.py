"""Marketplace analytics on Spark.

The package turns raw marketplace tables (orders, items, payments, reviews,
customers, products, sellers, geolocation) into cleaned staging tables, a star
schema and analytical marts (RFM, lifetime value, churn, cohorts, funnels,
revenue series, Pareto classes, market baskets), plus the measures and report
datasets built on them. Every operator is a ``DataFrame -> DataFrame``
function; composition happens in :mod:`mercato.plans`.
"""

from mercato.config import Params

__all__ = ["Params"]
