"""Business measures and report datasets.

Measures are aggregations at a stated grain: one row per group, one column
per measure. Shares are fractions (0-1) unless the name ends in ``_pct``.
Report datasets are those measures at the fixed groupings of each page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import safe_div, year_month
from mercato.operators.finance import MONEY_SUM, RUNNING_SUM


def _fraction_or_zero(num, den):
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def _share_of_total(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = col / sum(col) over all rows; the report tables are small
    (one row per segment, state or category), so the total is a global window."""
    return df.withColumn(out, safe_div(F.col(col), F.sum(col).over(Window.partitionBy())))


# ---------------------------------------------------------------- sales
def _sales_aggregates() -> list:
    delivered = F.col("order_status") == "delivered"
    return [
        F.sum("total_payment_value").cast(MONEY_SUM).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_customers"),
        F.avg("review_score").alias("average_review_score"),
        F.sum("total_freight_value").cast(MONEY_SUM).alias("total_freight"),
        F.count_if(delivered).alias("_delivered"),
        F.count_if(delivered & F.col("is_on_time_delivery")).alias("_on_time"),
    ]


def _sales_measures(totals: DataFrame, *groups: str) -> DataFrame:
    return totals.select(
        *groups, "total_revenue", "total_orders", "total_customers",
        _fraction_or_zero("total_revenue", "total_orders").alias("average_order_value"),
        "average_review_score", "total_freight",
        safe_div("_delivered", "total_orders").alias("delivery_rate"),
        safe_div("_on_time", "_delivered").alias("on_time_delivery_rate"),
    )


def sales_kpis(facts_with_buyer: DataFrame, by: list[str], where=None) -> DataFrame:
    """Executive sales measures per value of the columns ``by``, over the
    orders that satisfy ``where``. No columns give one row for all."""
    facts = facts_with_buyer if where is None else facts_with_buyer.where(where)
    return _sales_measures(facts.groupBy(*by).agg(*_sales_aggregates()), *by)


def monthly_sales_kpis(facts_with_buyer: DataFrame) -> DataFrame:
    """Executive sales measures per order month."""
    return sales_kpis(facts_with_buyer.withColumn("year_month", year_month("order_date")), ["year_month"])


CUBE = ["year_month", "state", "customer_segment", "cohort_month"]


def sales_cube(facts_with_buyer: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Executive sales measures for every combination of month and the buyer's
    state, segment and cohort, with all subtotals; ``grouped_by`` names the
    columns of a row's grouping."""
    buyers = customer_dim.select(
        "customer_unique_id", "state", "customer_segment", F.trunc("first_order_date", "month").alias("cohort_month")
    )
    facts = facts_with_buyer.withColumn("year_month", year_month("order_date")).join(buyers, "customer_unique_id", "left")
    totals = facts.cube(*CUBE).agg(*_sales_aggregates(), *[F.grouping(c).alias(f"_{c}") for c in CUBE])
    grouped_by = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, F.lit(c)) for c in CUBE])
    totals = totals.fillna(0, ["total_revenue", "total_freight"]).withColumn("grouped_by", grouped_by)
    return _sales_measures(totals, "grouped_by", *CUBE)


def report_cards(pareto_products: DataFrame, geo_performance: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """One row of whole-report figures: catalogue size and concentration,
    states and cities reached, and revenue of the last week and year to date."""
    money = "decimal(30,2)"
    top = F.col("cumulative_product_pct") <= 20

    def total(c, when=None):
        return F.coalesce(F.sum(c if when is None else F.when(when, F.col(c))), F.lit(0))

    def distinct_with_null(c):
        return F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))

    products = pareto_products.agg(
        F.count(F.lit(1)).alias("total_products"), distinct_with_null("product_category").alias("total_categories"),
        F.count_if(top).alias("top_20_products"), total("total_revenue", top).cast(money).alias("top_20_revenue"),
        _fraction_or_zero(total("total_revenue", top), total("total_revenue")).alias("top_20_revenue_share"),
    )
    places = geo_performance.agg(
        distinct_with_null("state").alias("total_states"), total("unique_cities").cast("bigint").alias("total_cities")
    )
    last = daily_revenue.agg(F.max("date").alias("last_date"))
    recent = daily_revenue.crossJoin(F.broadcast(last)).agg(
        F.max("last_date").alias("last_date"),
        total("total_revenue", F.col("date") >= F.date_trunc("week", "last_date").cast("date")).cast(money).alias("wtd_revenue"),
        total("total_revenue", F.col("date") >= F.trunc("last_date", "year")).cast(money).alias("ytd_revenue"),
    )
    return products.crossJoin(places).crossJoin(recent)


def _arrow(c):
    return F.when(c > 0.01, "up").when(c < -0.01, "down").otherwise("flat")


def period_over_period_kpis(facts_with_buyer: DataFrame) -> DataFrame:
    """Monthly revenue, orders and buyers against one and twelve months earlier."""
    monthly = facts_with_buyer.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_payment_value").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )

    def shifted(months: int, prefix: str):
        return monthly.select(
            F.add_months("month", months).alias("month"),
            F.col("revenue").alias(f"{prefix}_revenue"),
            F.col("orders").alias(f"{prefix}_orders"),
            F.col("customers").alias(f"{prefix}_customers"),
        )

    joined = monthly.join(shifted(1, "prior_month"), "month", "left").join(
        shifted(12, "prior_year"), "month", "left"
    )

    def growth(cur, prior):
        return safe_div(F.col(cur) - F.col(prior), F.col(prior))

    return joined.select(
        F.date_format("month", "yyyy-MM").alias("year_month"), "revenue", "orders", "customers",
        "prior_month_revenue", "prior_year_revenue", "prior_month_orders", "prior_year_orders",
        "prior_month_customers",
        F.coalesce(growth("revenue", "prior_month_revenue"), F.lit(0.0)).alias("revenue_mom"),
        F.coalesce(growth("revenue", "prior_year_revenue"), F.lit(0.0)).alias("revenue_yoy"),
        F.coalesce(growth("orders", "prior_month_orders"), F.lit(0.0)).alias("orders_mom"),
        F.coalesce(growth("orders", "prior_year_orders"), F.lit(0.0)).alias("orders_yoy"),
        growth("customers", "prior_month_customers").alias("customers_mom"),
    ).select(
        "*",
        _arrow(F.col("revenue_mom")).alias("revenue_arrow"),
        _arrow(F.col("orders_mom")).alias("orders_arrow"),
        _arrow(F.col("customers_mom")).alias("customers_arrow"),
    )


def period_to_date_revenue(order_facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily payments with year-, quarter-, month-to-date and cumulative totals."""
    per_day = order_facts.groupBy(F.col("order_date").alias("date")).agg(
        F.sum("total_payment_value").cast(MONEY_SUM).alias("_revenue"), F.count(F.lit(1)).alias("_orders")
    )
    days = calendar.select("date", "year", "quarter_number", "month").join(per_day, "date", "left").select(
        "date", "year", "quarter_number", "month",
        F.coalesce("_revenue", F.lit(0).cast("decimal(20,2)")).alias("day_revenue"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("_orders"),
    )

    def running(*keys):
        return (Window.partitionBy(*keys) if keys else Window).orderBy("date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    return days.select(
        "date", "day_revenue",
        F.sum("day_revenue").over(running("year")).cast(RUNNING_SUM).alias("ytd_revenue"),
        F.sum("day_revenue").over(running("year", "quarter_number")).cast(RUNNING_SUM).alias("qtd_revenue"),
        F.sum("day_revenue").over(running("year", "month")).cast(RUNNING_SUM).alias("mtd_revenue"),
        F.sum("day_revenue").over(running()).cast(RUNNING_SUM).alias("cumulative_revenue"),
        F.sum("_orders").over(running()).cast("bigint").alias("cumulative_orders"),
    )


def delivery_date_revenue(order_facts: DataFrame) -> DataFrame:
    """Payments and orders by the month of delivery (calendar days only)."""
    delivered = F.to_date(F.col("delivery_date_key").cast("string"), "yyyyMMdd")
    return (
        order_facts.filter(F.col("delivery_date_key").isNotNull())
        .groupBy(F.date_format(delivered, "yyyy-MM").alias("year_month"))
        .agg(F.sum("total_payment_value").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


def repeat_purchase_kpis(facts_with_buyer: DataFrame) -> DataFrame:
    """Single and repeat buyers per order year, orders counted inside the year.
    Orders of unknown people are left out."""
    per_buyer = facts_with_buyer.where("customer_unique_id IS NOT NULL").groupBy(F.year("order_date").alias("year"), "customer_unique_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_payment_value").alias("_revenue")
    )
    return per_buyer.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_orders") == 1).alias("single_purchasers"),
        F.count_if(F.col("_orders") > 1).alias("repeat_purchasers"),
        F.sum("_orders").alias("_orders"),
        F.sum("_revenue").alias("_revenue"),
    ).select(
        F.col("year").cast("int"), "customers", "single_purchasers", "repeat_purchasers",
        _fraction_or_zero("single_purchasers", "customers").alias("single_pct"),
        _fraction_or_zero("repeat_purchasers", "customers").alias("repeat_pct"),
        safe_div("_orders", "customers").alias("avg_orders_per_customer"),
        safe_div("_revenue", "customers").alias("revenue_per_customer"),
    )


# ---------------------------------------------------------------- customer reports
def rfm_report(rfm: DataFrame, playbook: DataFrame) -> DataFrame:
    """Segments with the playbook, largest first."""
    per = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(20,2)").alias("segment_revenue"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
    )
    per = _share_of_total(per, "customers", "segment_pct")
    per = _share_of_total(per, "segment_revenue", "segment_revenue_pct")
    book = playbook.select("rfm_segment", "priority", "segment_description", "recommended_action")
    return per.join(F.broadcast(book), "rfm_segment", "left").select(
        "rfm_segment", "priority", "segment_description", "recommended_action", "customers",
        "segment_revenue", "avg_recency", "avg_frequency", "avg_monetary", "segment_pct",
        "segment_revenue_pct",
    ).orderBy(F.col("customers").desc(), F.col("rfm_segment").asc())


def clv_report(clv: DataFrame) -> DataFrame:
    per = clv.groupBy("clv_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("historical_clv").cast("decimal(20,2)").alias("total_historical_clv"),
        F.avg(F.col("historical_clv").cast("double")).alias("avg_historical_clv"),
        F.sum("predicted_clv").alias("total_predicted_clv"),
        F.avg("predicted_clv").alias("avg_predicted_clv"),
    )
    per = _share_of_total(per, "customers", "segment_pct")
    return _share_of_total(per, "total_historical_clv", "historical_revenue_pct")


def churn_report(churn: DataFrame) -> DataFrame:
    per = churn.groupBy("churn_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("days_since_last_order").alias("avg_days_since_last_order"),
        F.avg("churn_risk_score").alias("avg_churn_risk_score"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"),
    )
    per = _share_of_total(per, "customers", "status_pct")
    per = _share_of_total(per, "revenue", "revenue_pct")
    return per.select(
        "churn_status", "customers", "status_pct", "avg_days_since_last_order", "avg_churn_risk_score",
        "revenue", "revenue_pct",
        F.when(F.col("churn_status").isin("At Risk", "Cooling"), F.col("revenue"))
        .otherwise(F.lit(0).cast("decimal(20,2)")).alias("at_risk_revenue"),
    )


def retention_matrix(retention: DataFrame) -> DataFrame:
    """Cohort-by-period retention (fractions) plus the blended curve, whose
    rows have a NULL cohort and sum only cohorts with a row at that period."""
    cells = retention.select(
        "cohort_month", "period_number", "cohort_size", "active_customers",
        safe_div("active_customers", "cohort_size").alias("retention"),
    )
    blended = retention.groupBy("period_number").agg(
        F.sum("cohort_size").cast("bigint").alias("cohort_size"),
        F.sum("active_customers").cast("bigint").alias("active_customers"),
    ).select(
        F.lit(None).cast("date").alias("cohort_month"), "period_number", "cohort_size", "active_customers",
        safe_div("active_customers", "cohort_size").alias("retention"),
    )
    return cells.unionByName(blended)


# ---------------------------------------------------------------- funnel, products, baskets, geo
def funnel_report(funnel: DataFrame) -> DataFrame:
    return funnel.agg(
        *[F.sum(c).cast("bigint").alias(c) for c in (
            "orders_placed", "orders_approved", "orders_shipped", "orders_delivered",
            "orders_reviewed", "orders_canceled")],
        *[F.avg(c).alias(c) for c in (
            "placed_to_approved_pct", "approved_to_shipped_pct", "shipped_to_delivered_pct",
            "overall_delivery_rate", "cancellation_rate", "avg_days_to_delivery")],
    ).withColumn(
        "delivered_to_reviewed", safe_div("orders_reviewed", "orders_delivered")
    ).withColumn("funnel_drop_off_rate", F.lit(100.0) - F.col("overall_delivery_rate"))


def product_report(pareto: DataFrame) -> DataFrame:
    top = F.col("cumulative_product_pct") <= 20
    per = pareto.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.count_if(top).alias("top20_products"),
        F.coalesce(F.sum(F.when(top, F.col("total_revenue"))), F.lit(0)).cast("decimal(20,2)").alias("top20_revenue"),
    )
    per = per.withColumn("avg_revenue_per_product", _fraction_or_zero("revenue", "products")).withColumn(
        "top20_revenue_pct", safe_div("top20_revenue", "revenue")
    )
    per = _share_of_total(per, "revenue", "category_revenue_pct")
    return per.select(
        "product_category", "products", "revenue", "orders", "avg_revenue_per_product",
        "top20_products", "top20_revenue", "top20_revenue_pct", "category_revenue_pct",
    )


def basket_kpis(basket: DataFrame) -> DataFrame:
    return basket.agg(
        F.count(F.lit(1)).alias("total_pairs"),
        F.coalesce(F.sum("pair_count"), F.lit(0)).cast("bigint").alias("total_pair_occurrences"),
        F.avg("support_pct").alias("avg_support_pct"),
        F.max("support_pct").alias("max_support_pct"),
        F.avg("confidence_a_to_b_pct").alias("avg_confidence_pct"),
        F.avg("lift").alias("avg_lift"),
        F.max("lift").alias("max_lift"),
        F.count_if(F.col("lift") > 1.5).alias("high_lift_pairs"),
        F.count_if((F.col("lift") > 1) & (F.col("confidence_a_to_b_pct") > 10)).alias("cross_sell_opportunities"),
    )


def geo_report(geo: DataFrame) -> DataFrame:
    per = geo.groupBy("state").agg(
        F.sum("total_revenue").cast("decimal(21,2)").alias("revenue"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.avg("average_review_score").alias("avg_review"),
        F.sum("delivered_orders").alias("_delivered"),
        F.sum("canceled_orders").alias("_canceled"),
    )
    per = _share_of_total(per, "revenue", "revenue_pct")
    return per.select(
        "state", "revenue", "orders",
        _fraction_or_zero("revenue", "orders").alias("aov"),
        "avg_review",
        _fraction_or_zero("_delivered", "orders").alias("delivery_rate"),
        _fraction_or_zero("_canceled", "orders").alias("cancellation_rate"),
        "revenue_pct",
        F.dense_rank().over(Window.orderBy(F.col("revenue").desc())).cast("int").alias("revenue_rank"),
    )


def trend_report(series: DataFrame) -> DataFrame:
    """The trend page: daily revenue with its 7, 28 and 90-day means, the
    revenue accumulated within each quarter, and month-over-month growth."""
    return series.select(
        "date", "year", "quarter_number", "month", "total_revenue",
        "rolling_avg_revenue_7d", "rolling_avg_revenue_28d", "rolling_avg_revenue_90d",
        F.col("qtd_revenue").alias("quarter_cumulative_revenue"),
        "cumulative_revenue", "revenue_growth_mom_pct", "revenue_growth_yoy_pct",
    )


# ---------------------------------------------------------------- retention and time-series cards
RETENTION_CHECKPOINTS = (1, 3, 6)


def retention_kpis(retention: DataFrame) -> DataFrame:
    """One row of retention cards over the cohort-by-period table.

    A period's rate sums active people over the sizes of the cohorts that
    have a row at that period (cohorts without activity are left out of both).
    """
    def period_rate(k: int):
        at = F.col("period_number") == k
        return safe_div(
            F.sum(F.when(at, F.col("active_customers"))), F.sum(F.when(at, F.col("cohort_size")))
        )

    later = F.col("period_number") > 0
    cards = retention.agg(
        F.count_distinct("cohort_month").alias("total_cohorts"),
        F.sum(F.when(F.col("period_number") == 0, F.col("cohort_size"))).cast("bigint").alias("cohort_size"),
        F.sum(F.when(later, F.col("active_customers"))).cast("bigint").alias("retained_customers"),
        safe_div(F.sum(F.when(later, F.col("active_customers"))), F.sum(F.when(later, F.col("cohort_size"))))
        .alias("retention_rate"),
        *[period_rate(k).alias(f"p{k}_retention_rate") for k in RETENTION_CHECKPOINTS],
        F.max_by("cohort_size", "cohort_month").alias("latest_cohort_size"),
    )
    return cards.select(
        "total_cohorts", "cohort_size", "retained_customers", "retention_rate",
        (F.lit(1.0) - F.col("retention_rate")).alias("cohort_churn_rate"),
        *[f"p{k}_retention_rate" for k in RETENTION_CHECKPOINTS],
        (F.col("p1_retention_rate") - F.col("p6_retention_rate")).alias("avg_p1_p6_drop"),
        F.col("latest_cohort_size").cast("bigint"),
    )


def time_series_kpis(series: DataFrame) -> DataFrame:
    """Per month of the daily series: revenue and orders, the month's mean
    7, 28 and 90-day moving averages and week-over-week growth, and month-
    and year-over-year growth (fractions) of the monthly revenue."""
    monthly = series.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("total_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.avg("rolling_avg_revenue_7d").alias("avg_7d_ma_revenue"),
        F.avg("rolling_avg_revenue_28d").alias("avg_28d_ma_revenue"),
        F.avg("rolling_avg_revenue_90d").alias("avg_90d_ma_revenue"),
        F.avg("revenue_growth_wow_pct").alias("avg_revenue_wow_pct"),
    )
    prior = monthly.select(F.col("month").alias("_m"), F.col("revenue").alias("_r"))
    month_before = prior.select(F.add_months("_m", 1).alias("month"), F.col("_r").alias("prior_month_revenue"))
    year_before = prior.select(F.add_months("_m", 12).alias("month"), F.col("_r").alias("prior_year_revenue"))
    out = monthly.join(month_before, "month", "left").join(year_before, "month", "left")
    return out.select(
        "month", "revenue", "orders", "avg_7d_ma_revenue", "avg_28d_ma_revenue", "avg_90d_ma_revenue",
        "avg_revenue_wow_pct",
        safe_div(F.col("revenue") - F.col("prior_month_revenue"), "prior_month_revenue").alias("revenue_mom"),
        safe_div(F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue").alias("revenue_yoy"),
    )


def _board(df: DataFrame, board: str, item, value, k: int, tie) -> DataFrame:
    """Top ``k`` rows by ``value`` (ties by ``tie``) as (board, rank, item, value);
    ``orderBy().limit()`` is a distributed top-k."""
    top = df.select(item.alias("item"), value.cast("double").alias("value"), tie.alias("_tie")).filter(
        F.col("value").isNotNull()
    ).orderBy(F.col("value").desc(), F.col("_tie").asc()).limit(k)
    w = Window.orderBy(F.col("value").desc(), F.col("_tie").asc())
    return top.select(F.lit(board).alias("board"), F.row_number().over(w).cast("int").alias("rank"), "item", "value")


def leaderboards(buyers: DataFrame, churn: DataFrame, categories: DataFrame, basket: DataFrame,
                 geo: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard top-``k`` lists: buyers by revenue, At Risk buyers by revenue,
    categories by revenue, product pairs by lift and states by revenue."""
    c = F.col
    by_category = categories.groupBy("product_category").agg(F.sum("total_revenue").alias("revenue"))
    by_state = geo.groupBy("state").agg(F.sum("total_revenue").alias("revenue"))
    boards = [
        _board(buyers, "customers_by_revenue", c("customer_unique_id"), c("total_revenue"), k, c("customer_unique_id")),
        _board(churn.filter(c("churn_status") == "At Risk"), "at_risk_customers", c("customer_unique_id"),
               c("total_revenue"), k, c("customer_unique_id")),
        _board(by_category, "categories_by_revenue", c("product_category"), c("revenue"), k, c("product_category")),
        _board(basket, "pairs_by_lift", F.concat_ws(" + ", "product_a", "product_b"), c("lift"), k,
               F.concat_ws(" + ", "product_a", "product_b")),
        _board(by_state, "states_by_revenue", c("state"), c("revenue"), k, c("state")),
    ]
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


# ---------------------------------------------------------------- executive page and leaderboards
def executive_summary(facts_with_buyer: DataFrame, categories: DataFrame) -> DataFrame:
    """Per order month: payments revenue, orders, distinct buyers, order value,
    and the month's top category by item revenue (ties to the smaller name).

    The top category is a ``min_by`` over (revenue descending, name), a
    partial aggregate per month rather than a sort of the month's categories.
    """
    monthly = facts_with_buyer.groupBy(year_month("order_date").alias("year_month")).agg(
        F.sum("total_payment_value").cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )
    known = categories.filter(F.col("product_category").isNotNull())
    top = known.groupBy("year_month").agg(
        F.min_by(
            F.struct("product_category", "total_revenue"),
            F.struct(
                F.col("total_revenue").isNull().alias("_nulls_last"), (-F.col("total_revenue")).alias("_desc"),
                F.col("product_category"),
            ),
        ).alias("t")
    ).select("year_month", F.col("t.product_category").alias("top_category"),
             F.col("t.total_revenue").alias("top_category_revenue"))
    return monthly.join(top, "year_month", "left").select(
        "year_month", "revenue", "orders", "customers",
        _fraction_or_zero("revenue", "orders").alias("average_order_value"),
        "top_category", "top_category_revenue",
    )


def category_heatmap(category_pairs: DataFrame, enriched_items: DataFrame) -> DataFrame:
    """Both directions of every category pair with the orders holding both and
    the share of the row category's orders that also hold the column category."""
    per_category = (
        enriched_items.filter(F.col("product_category_english").isNotNull())
        .groupBy(F.col("product_category_english").alias("category"))
        .agg(F.count_distinct("order_id").alias("_category_orders"))
    )
    both_ways = category_pairs.select(
        F.col("category_a").alias("row_category"), F.col("category_b").alias("column_category"), "orders"
    ).unionByName(category_pairs.select(
        F.col("category_b").alias("row_category"), F.col("category_a").alias("column_category"), "orders"
    ))
    return both_ways.join(
        per_category, both_ways["row_category"] == per_category["category"]
    ).select(
        "row_category", "column_category", F.col("orders").alias("co_orders"),
        F.round(F.lit(100.0) * safe_div("orders", "_category_orders"), 2).alias("share_of_row_pct"),
    )


def seller_leaderboard(seller_dim: DataFrame, scorecard: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sellers with the greatest revenue (ties by id) with orders,
    state, on-time share of delivered orders and mean review."""
    board = seller_dim.filter(F.col("total_orders") > 0).select(
        "seller_id", "state", "total_revenue", "total_orders"
    ).join(scorecard.select("seller_id", "late_delivery_rate", "avg_review"), "seller_id", "left")
    top = board.orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "seller_id", "state", "total_revenue", "total_orders",
        (F.lit(1.0) - F.col("late_delivery_rate")).alias("on_time_rate"), "avg_review",
    )


PRODUCT_CUBE = ["year_month", "product_category", "seller_state", "customer_state"]
ORDER_STAGES = ("orders", "approved", "shipped", "delivered", "reviewed", "canceled")


def product_funnel_cube(enriched_items: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Product and funnel measures for every combination of month, category,
    seller state and customer state, with all subtotals; ``grouped_by`` names
    the columns of a row's grouping.

    An order can span categories and seller states, so distinct orders don't
    add up. Each order is therefore marked on one of its rows per category,
    per seller state, per both and overall. Marks do add up, so the cube runs
    over a few summed cells and not over the items.
    """
    orders = enriched_orders.select(
        "order_id", F.col("state").alias("customer_state"), F.lit(1).alias("orders"),
        *[F.when(F.col(c).isNotNull(), 1).otherwise(0).alias(stage) for stage, c in (
            ("approved", "order_approved_at"), ("shipped", "delivered_carrier_date"), ("delivered", "delivered_customer_date"))],
        F.when(F.col("review_count") > 0, 1).otherwise(0).alias("reviewed"),
        F.when(F.col("order_status") == "canceled", 1).otherwise(0).alias("canceled"),
    )
    items = enriched_items.select(
        "order_id", "order_item_id", "product_id", year_month("order_date").alias("year_month"),
        F.col("product_category_english").alias("product_category"), "seller_state",
        (F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("value"),
    ).join(orders, "order_id")
    spans = {"": [], "c": ["product_category"], "s": ["seller_state"], "cs": ["product_category", "seller_state"]}
    marks = {
        f"mark_{k}": F.row_number().over(Window.partitionBy("order_id", *by).orderBy("order_item_id", "product_id")) == 1
        for k, by in spans.items()
    }
    cells = items.withColumns(marks).groupBy(*PRODUCT_CUBE).agg(
        F.count(F.lit(1)).alias("units"), F.sum("value").alias("revenue"),
        *[F.sum(F.when(F.col(f"mark_{k}"), F.col(stage)).otherwise(0)).alias(f"{stage}_{k}") for k in spans for stage in ORDER_STAGES],
    )
    grouped = [F.grouping(c).alias(f"_{c}") for c in PRODUCT_CUBE]
    grouped_by = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, F.lit(c)) for c in PRODUCT_CUBE])

    def distinct_orders(stage: str):
        by_category, by_seller = F.col("_product_category") == 0, F.col("_seller_state") == 0
        return (
            F.when(by_category & by_seller, F.col(f"{stage}_cs")).when(by_category, F.col(f"{stage}_c"))
            .when(by_seller, F.col(f"{stage}_s")).otherwise(F.col(f"{stage}_")).alias(stage)
        )

    sums = cells.cube(*PRODUCT_CUBE).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), *grouped,
        *[F.sum(f"{stage}_{k}").alias(f"{stage}_{k}") for k in spans for stage in ORDER_STAGES],
    ).select(grouped_by.alias("grouped_by"), *PRODUCT_CUBE, "units", "revenue", *[distinct_orders(s) for s in ORDER_STAGES])
    products = items.select(*PRODUCT_CUBE, "product_id").distinct().cube(*PRODUCT_CUBE).agg(
        F.count_distinct("product_id").alias("products"), *grouped
    ).select(grouped_by.alias("grouped_by"), *PRODUCT_CUBE, "products")
    # Joined by grouping, as NULL is a value of its own here.
    measures = ["units", "revenue", "products", *ORDER_STAGES]
    both = sums.unionByName(products, allowMissingColumns=True).groupBy("grouped_by", *PRODUCT_CUBE)
    return both.agg(*[F.max(m).cast("decimal(21,2)" if m == "revenue" else "bigint").alias(m) for m in measures]).where("units > 0")
