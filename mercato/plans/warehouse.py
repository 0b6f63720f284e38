"""Lazily built models of one raw-data folder.

Each property is one model of the warehouse (staging, enriched views,
dimensions, facts and marts), built from the properties it depends on, so a
query plans only what it reads and Catalyst sees one logical plan per action.
Scalars that parameterise later plans (the analysis anchor and the calendar's
range) are scalar subqueries, so they stay inside the plan that uses them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mercato.config import DEFAULT_AS_OF, Params
from mercato.operators import cleaning, customer, dimensions, enrich, facts, finance, marketing
from mercato.sources.tables import RawTables


# The tables of the star schema and marts, in dependency order, and the models they hold.
MARTS = {
    "calendar_dimension": "calendar",
    "customer_dimension": "customer_dim",
    "cohort_dimension": "cohort_dim",
    "product_dimension": "product_dim",
    "seller_dimension": "seller_dim",
    "order_facts": "order_facts",
    "order_item_facts": "order_item_facts",
    "rfm_segments": "rfm",
    "customer_lifetime_value": "clv",
    "churn_risk": "churn",
    "cohort_retention": "cohort_retention",
    "order_funnel": "funnel",
    "revenue_time_series": "time_series",
    "pareto_products": "pareto_products",
    "payment_analysis": "payment_analysis",
    "category_performance": "category_performance",
    "geo_performance": "geo_performance",
    "market_basket": "market_basket",
}


class Warehouse:
    """All models over the raw tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        params: Params | None = None,
        raw_overrides: dict[str, DataFrame] | None = None,
    ):
        """``raw_overrides`` replaces named raw tables (for example a filtered
        ``order_headers`` to rebuild the warehouse as of an earlier date)."""
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or Params(as_of=DEFAULT_AS_OF)
        self.raw = RawTables(spark, data_dir)
        for name, df in (raw_overrides or {}).items():
            self.raw._cache[name] = df

    def pin(self, **models: DataFrame) -> "Warehouse":
        """Use the given DataFrames (typically stored tables) for the named
        models, so that later models read them instead of recomputing them."""
        for name, df in models.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"no model named {name}")
            self.__dict__[name] = df
        return self

    # ---- staging -------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    @cached_property
    def geolocation(self) -> DataFrame:
        return cleaning.clean_geolocation(self.raw.geolocation)

    @cached_property
    def order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw.order_items)

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw.order_payments)

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw.order_reviews)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw.order_headers)

    @cached_property
    def category_translation(self) -> DataFrame:
        return cleaning.clean_category_translation(self.raw.category_translation)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.products, self.raw.category_translation)

    @cached_property
    def sellers(self) -> DataFrame:
        return cleaning.clean_sellers(self.raw.sellers)

    # ---- enriched views ------------------------------------------------
    @cached_property
    def enriched_orders(self) -> DataFrame:
        return enrich.enrich_orders(
            self.orders, self.customers, self.order_items, self.payments, self.reviews
        )

    @cached_property
    def enriched_items(self) -> DataFrame:
        return enrich.enrich_order_items(self.sold_items, self.sellers)

    @cached_property
    def sold_items(self) -> DataFrame:
        return enrich.sold_items(self.order_items, self.orders, self.products)

    # ---- scalars -------------------------------------------------------
    @cached_property
    def calendar_bounds(self):
        return facts.calendar_bounds(self.orders)

    @cached_property
    def anchor(self):
        """Latest order date among enriched orders: "now" for recency marts."""
        return customer.analysis_anchor(self.enriched_orders)

    # ---- dimensions ----------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.calendar_dimension(self.orders, self.params.as_of)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return dimensions.customer_dimension(self.customers, self.enriched_orders, self.params)

    @cached_property
    def buyers(self) -> DataFrame:
        return dimensions.buyers(self.customer_dim)

    @cached_property
    def cohort_dim(self) -> DataFrame:
        return dimensions.cohort_dimension(self.customer_dim)

    @cached_property
    def product_dim(self) -> DataFrame:
        return dimensions.product_dimension(
            self.products, self.enriched_items, self.enriched_orders, self.params
        )

    @cached_property
    def seller_primary_category(self) -> DataFrame:
        return dimensions.seller_primary_category(self.sold_items, self.sellers)

    @cached_property
    def seller_dim(self) -> DataFrame:
        return dimensions.seller_dimension(
            self.sellers, self.geolocation, self.sold_items, self.params
        )

    # ---- facts ---------------------------------------------------------
    @cached_property
    def order_facts(self) -> DataFrame:
        return facts.order_facts(self.enriched_orders, self.calendar_bounds)

    @cached_property
    def order_item_facts(self) -> DataFrame:
        return facts.order_item_facts(self.enriched_items, self.enriched_orders, self.calendar_bounds)

    # ---- customer marts ------------------------------------------------
    @cached_property
    def rfm(self) -> DataFrame:
        return customer.rfm_segments(self.customer_dim, self.anchor)

    @cached_property
    def clv(self) -> DataFrame:
        return customer.customer_lifetime_value(self.customer_dim, self.anchor, self.params)

    @cached_property
    def churn(self) -> DataFrame:
        return customer.churn_risk(self.customer_dim, self.anchor, self.params)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return customer.cohort_retention(
            self.customer_dim, self.enriched_orders, self.cohort_dim, self.params.as_of
        )

    # ---- finance marts -------------------------------------------------
    @cached_property
    def funnel(self) -> DataFrame:
        return finance.order_funnel(self.enriched_orders)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return finance.daily_revenue(self.enriched_orders, self.calendar)

    @cached_property
    def time_series(self) -> DataFrame:
        return finance.revenue_time_series(self.enriched_orders, self.calendar)

    @cached_property
    def pareto_products(self) -> DataFrame:
        return finance.pareto_products(self.product_dim)

    @cached_property
    def payment_analysis(self) -> DataFrame:
        return finance.payment_analysis(self.payments, self.orders)

    # ---- marketing marts -----------------------------------------------
    @cached_property
    def category_performance(self) -> DataFrame:
        return marketing.category_performance(self.enriched_items)

    @cached_property
    def geo_performance(self) -> DataFrame:
        return marketing.geo_performance(self.enriched_orders)

    @cached_property
    def market_basket(self) -> DataFrame:
        return marketing.market_basket(self.enriched_items, self.params.basket_min_pair_count)

    # ---- facts with the buyer, for measures that count people ------------
    @cached_property
    def facts_with_buyer(self) -> DataFrame:
        return facts.order_facts(self.enriched_orders, self.calendar_bounds, with_buyer=True)

    @cached_property
    def pareto_customers(self) -> DataFrame:
        return finance.pareto_classes(
            self.buyers.select("customer_unique_id", "total_revenue"), "customer_unique_id", "total_revenue"
        )

    @cached_property
    def pareto_sellers(self) -> DataFrame:
        return finance.pareto_classes(
            self.seller_dim.select("seller_id", "total_revenue"), "seller_id", "total_revenue"
        )

    def staging(self) -> dict[str, DataFrame]:
        """Cleaned tables under their source names, as the data tests address them."""
        return {
            "customers": self.customers,
            "geolocation": self.geolocation,
            "order_headers": self.orders,
            "order_items": self.order_items,
            "order_payments": self.payments,
            "order_reviews": self.reviews,
            "products": self.products,
            "sellers": self.sellers,
            "category_translation": self.category_translation,
        }
