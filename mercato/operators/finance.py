"""Finance marts: order funnel, daily revenue series, Pareto classes, payments.

The daily series has one row per calendar day, so its windows (moving
averages, running totals) run over a table bounded by the date range rather
than by the order volume; the per-day aggregation before it is a partial
(map-side) aggregate over the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import date_key, ntz_seconds_between, pct, safe_div, year_month
from mercato.functions.ids import with_short_ids
from mercato.functions.ranking import asc, desc, global_rank
from mercato.session import checkpointed

# Money sums keep two decimals: per group 20 digits, running totals 30.
MONEY_SUM = "decimal(20,2)"
RUNNING_SUM = "decimal(30,2)"


# ---------------------------------------------------------------- funnel
def _seconds_between(start, end):
    return ntz_seconds_between(start, end)


def order_funnel(enriched_orders: DataFrame) -> DataFrame:
    """Monthly five-stage funnel: placed, approved, shipped, delivered, reviewed.

    Stages are counted independently (a delivered order without an approval
    time still counts as delivered), so drop-offs can be negative. Durations
    from the order start at the order date's midnight.
    """
    placed_at = F.col("order_date").cast("timestamp_ntz")
    approved, carrier, delivered = (
        F.col("order_approved_at"), F.col("delivered_carrier_date"), F.col("delivered_customer_date")
    )
    day = F.lit(86400.0)
    monthly = (
        enriched_orders.withColumn("month_date", F.trunc("order_date", "month"))
        .groupBy("month_date")
        .agg(
            F.count(F.lit(1)).alias("orders_placed"),
            F.count(approved).alias("orders_approved"),
            F.count(carrier).alias("orders_shipped"),
            F.count(delivered).alias("orders_delivered"),
            F.count_if(F.col("review_count") > 0).alias("orders_reviewed"),
            F.count_if(F.col("order_status") == "canceled").alias("orders_canceled"),
            F.count_if(F.col("order_status") == "unavailable").alias("orders_unavailable"),
            F.sum("total_price").alias("_price"),
            F.avg(_seconds_between(placed_at, approved) / day).alias("_to_approval"),
            F.avg(_seconds_between(approved, carrier) / day).alias("_to_ship"),
            F.avg(_seconds_between(carrier, delivered) / day).alias("_in_transit"),
            F.avg(_seconds_between(placed_at, delivered) / day).alias("_to_delivery"),
        )
    )
    c = F.col
    return monthly.select(
        "month_date",
        F.date_format("month_date", "MMM-yyyy").alias("month_year"),
        "orders_placed", "orders_approved", "orders_shipped", "orders_delivered",
        "orders_reviewed", "orders_canceled", "orders_unavailable",
        (c("orders_placed") - c("orders_approved")).alias("dropped_before_approval"),
        (c("orders_approved") - c("orders_shipped")).alias("dropped_before_shipping"),
        (c("orders_shipped") - c("orders_delivered")).alias("dropped_before_delivery"),
        (c("orders_delivered") - c("orders_reviewed")).alias("dropped_before_review"),
        pct("orders_approved", "orders_placed").alias("placed_to_approved_pct"),
        pct("orders_shipped", "orders_approved").alias("approved_to_shipped_pct"),
        pct("orders_delivered", "orders_shipped").alias("shipped_to_delivered_pct"),
        pct("orders_reviewed", "orders_delivered").alias("delivered_to_reviewed_pct"),
        pct("orders_delivered", "orders_placed").alias("overall_delivery_rate"),
        pct("orders_reviewed", "orders_placed").alias("overall_review_rate"),
        pct("orders_canceled", "orders_placed").alias("cancellation_rate"),
        pct("orders_unavailable", "orders_placed").alias("unavailability_rate"),
        F.round(safe_div("_price", "orders_placed"), 2).alias("avg_order_value"),
        F.round("_to_approval", 1).alias("avg_days_to_approval"),
        F.round("_to_ship", 1).alias("avg_days_to_ship"),
        F.round("_in_transit", 1).alias("avg_days_in_transit"),
        F.round("_to_delivery", 1).alias("avg_days_to_delivery"),
    )


# ---------------------------------------------------------------- daily series
def daily_activity(enriched_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day: order counts and money, zero on days without orders.

    The result has one row per day, however many orders there are, and the
    series marts read it several times (self-joins for prior periods, several
    windows), so it is stored once: the reads then cost nothing and the
    lineage to the order tables is cut.
    """
    per_day = enriched_orders.groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
        F.sum("total_price").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("total_freight_value").cast(MONEY_SUM).alias("total_freight"),
        F.sum("review_count").alias("total_reviews"),
        F.sum("total_score").alias("_score_sum"),
    )
    zero_money = F.lit(0).cast("decimal(20,2)")
    days = calendar.select("date", "date_key", "year", "quarter_number", "month", "iso_year", "week",
                           "iso_year_week")
    return checkpointed(days.join(per_day, "date", "left").select(
        "date", "date_key", "year", "quarter_number", "month", "iso_year", "week", "iso_year_week",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.coalesce("canceled_orders", F.lit(0)).cast("bigint").alias("canceled_orders"),
        F.coalesce("total_revenue", zero_money).alias("total_revenue"),
        F.coalesce("total_freight", zero_money).alias("total_freight"),
        (F.coalesce("total_revenue", zero_money) + F.coalesce("total_freight", zero_money)).alias("gross_revenue"),
        F.coalesce("total_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
        safe_div("total_revenue", "total_orders").alias("average_order_value"),
        safe_div("_score_sum", "total_reviews").alias("avg_review_score"),
    ))


def _shifted(series: DataFrame, shift, names: dict) -> DataFrame:
    """Values of the day ``shift(date)`` earlier, joined back on the date."""
    prior = series.select(
        F.col("date").alias("_prior_date"), *[F.col(src).alias(dst) for src, dst in names.items()]
    )
    return series.join(prior, shift(F.col("date")) == F.col("_prior_date"), "left").drop("_prior_date")


PRIOR_SHIFTS = {
    "week": lambda d: F.date_sub(d, 7),
    "month": lambda d: F.add_months(d, -1),
    "year": lambda d: F.add_months(d, -12),
}


def with_prior_periods(series: DataFrame, measures: list[str]) -> DataFrame:
    """``<measure>_prev_{week,month,year}``: the single day 7 days, one
    calendar month or one year earlier (month ends clipped); NULL when that
    day is outside the series."""
    out = series
    for period, shift in PRIOR_SHIFTS.items():
        out = _shifted(out, shift, {m: f"{m}_prev_{period}" for m in measures})
    return out


def daily_revenue(enriched_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gap-free daily revenue with prior periods, moving averages and running totals."""
    base = daily_activity(enriched_orders, calendar)
    with_prior = with_prior_periods(base.select(
        "date", "year", "month", "total_orders", "delivered_orders", "canceled_orders",
        F.col("total_revenue"), "total_freight", "gross_revenue", "total_reviews",
    ).withColumnRenamed("total_revenue", "revenue"), ["revenue"])
    by_date = Window.orderBy("date")
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_prior.select(
        "date", "total_orders", "delivered_orders", "canceled_orders",
        F.col("revenue").alias("total_revenue"), "total_freight", "gross_revenue", "total_reviews",
        F.col("revenue_prev_week"), F.col("revenue_prev_month"), F.col("revenue_prev_year"),
        F.avg(F.col("revenue").cast("double")).over(by_date.rowsBetween(-6, 0)).alias("rolling_avg_revenue_7d"),
        F.avg(F.col("revenue").cast("double")).over(by_date.rowsBetween(-27, 0)).alias("rolling_avg_revenue_28d"),
        F.sum("revenue").over(running).cast(RUNNING_SUM).alias("cumulative_revenue"),
        F.sum("revenue").over(Window.partitionBy("year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)).cast(RUNNING_SUM).alias("ytd_revenue"),
        F.sum("revenue").over(Window.partitionBy("year", "month").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)).cast(RUNNING_SUM).alias("mtd_revenue"),
        F.round(F.lit(100.0) * safe_div(F.col("revenue") - F.col("revenue_prev_month"), "revenue_prev_month"), 2).alias("revenue_growth_mom_pct"),
    )


MOVING_WINDOWS = (7, 28, 90, 365)
TO_DATE_PERIODS = {
    "cumulative": [],
    "ytd": ["year"],
    "qtd": ["year", "quarter_number"],
    "mtd": ["year", "month"],
    "wtd": ["iso_year", "week"],
}


def revenue_time_series(enriched_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """The full daily time-series mart.

    For orders, revenue (item price) and order value (revenue / orders,
    2 places): values of the same day a week, month and year earlier; trailing
    7, 28, 90 and 365-day means (shorter at the start of the series);
    cumulative, year-, quarter-, month- and ISO-week-to-date totals; and
    week-, month- and year-over-year growth in percent.
    """
    base = daily_activity(enriched_orders, calendar).withColumnRenamed(
        "total_orders", "orders"
    ).withColumnRenamed("total_revenue", "revenue").withColumn(
        "aov", F.round(safe_div("revenue", "orders"), 2)
    )
    series = with_prior_periods(base, ["orders", "revenue", "aov"])
    by_date = Window.orderBy("date")
    cols = []
    for n in MOVING_WINDOWS:
        frame = by_date.rowsBetween(1 - n, 0)
        cols += [
            F.avg(F.col("orders").cast("double")).over(frame).alias(f"rolling_avg_orders_{n}d"),
            F.avg(F.col("revenue").cast("double")).over(frame).alias(f"rolling_avg_revenue_{n}d"),
            F.round(
                safe_div(F.sum("revenue").over(frame), F.sum("orders").over(frame)), 2
            ).alias(f"rolling_avg_aov_{n}d"),
        ]
    for name, keys in TO_DATE_PERIODS.items():
        w = (Window.partitionBy(*keys) if keys else Window).orderBy("date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_orders = F.sum("orders").over(w)
        total_revenue = F.sum("revenue").over(w).cast(RUNNING_SUM)
        cols += [
            total_orders.alias(f"{name}_orders"),
            total_revenue.alias(f"{name}_revenue"),
            F.round(safe_div(total_revenue, total_orders), 2).alias(f"{name}_aov"),
        ]
    growth = []
    for label, period in (("wow", "week"), ("mom", "month"), ("yoy", "year")):
        for measure, out in (("orders", "order"), ("revenue", "revenue"), ("aov", "aov")):
            prior = F.col(f"{measure}_prev_{period}")
            growth.append(
                F.round(F.lit(100.0) * safe_div(F.col(measure) - prior, prior), 2).alias(
                    f"{out}_growth_{label}_pct"
                )
            )
    return series.select(
        "date_key", "date", "year", "quarter_number", "month", "iso_year_week",
        F.col("orders").alias("total_orders"), "delivered_orders", "canceled_orders",
        F.col("revenue").alias("total_revenue"), "total_freight", "gross_revenue",
        "total_reviews", "average_order_value", "avg_review_score",
        F.col("aov").alias("daily_aov"),
        *[f"{m}_prev_{p}" for m in ("orders", "revenue", "aov") for p in PRIOR_SHIFTS],
        *cols,
        *growth,
    )


# ---------------------------------------------------------------- pareto
def pareto_classes(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """ABC classes by cumulative share of ``value_col`` over rows with value > 0.

    Rows are ordered by value descending, then id ascending, with an exact
    distributed rank and prefix sum. The class compares the unrounded share
    in exact decimal arithmetic: up to 80% is A, up to 95% B, the rest C.
    """
    positive = df.filter(F.col(value_col) > 0)
    ranked = global_rank(
        positive, [desc(value_col), asc(id_col)], rank_col="revenue_rank", total_col="_n",
        running_sum=value_col, running_sum_col="_cum",
    )
    cum, total = F.col("_cum"), F.col("_cum_total")
    return ranked.select(
        "*",
        F.col("_cum").cast("decimal(30,2)").alias("cumulative_revenue"),
        F.round(F.lit(100.0) * safe_div(cum, total), 2).alias("cumulative_revenue_pct"),
        F.round(F.lit(100.0) * safe_div("revenue_rank", "_n"), 2).alias("cumulative_product_pct"),
        F.when(cum * 100 <= total * 80, "A").when(cum * 100 <= total * 95, "B").otherwise("C").alias("pareto_segment"),
    ).drop("_cum", "_cum_total", "_n")


def pareto_products(product_dim: DataFrame) -> DataFrame:
    """Products with revenue, ranked and classed A / B / C."""
    classed = pareto_classes(
        product_dim.select("product_id", "product_category", "total_orders", "total_revenue"),
        "product_id", "total_revenue",
    )
    return classed.select(
        "product_id", "product_category", "total_orders", "total_revenue",
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        "cumulative_revenue", "cumulative_revenue_pct", "cumulative_product_pct", "pareto_segment",
    )


# ---------------------------------------------------------------- payments
def payment_analysis(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (payment type, order month): volume, value and instalments.

    Payments keep orders that have no items; a payment whose order is unknown
    lands in a NULL month.
    """
    dates = with_short_ids(orders.select("order_id", "order_date"), "order_id")
    dated = with_short_ids(payments, "order_id").join(dates, "order_id", "left")
    return (
        dated.withColumn("year_month", year_month("order_date"))
        .groupBy("payment_type", "year_month")
        .agg(
            F.min("order_date").alias("_first_day"),
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("payment_value").cast(MONEY_SUM).alias("total_payment_value"),
            F.avg(F.col("payment_value").cast("double")).alias("average_payment_value"),
            F.avg(F.col("payment_installments").cast("double")).alias("average_installments"),
            F.max("payment_installments").alias("max_installments"),
        )
        .select(
            "payment_type", "year_month", date_key("_first_day").alias("month_date_key"),
            "total_transactions", "total_orders", "total_payment_value", "average_payment_value",
            "average_installments", "max_installments",
            safe_div("total_payment_value", "total_orders").alias("revenue_per_order"),
        )
    )


def _share_pct(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = 100 * col / total of col, 2 places (one row per class or category)."""
    return df.withColumn(
        out, F.round(F.lit(100.0) * safe_div(F.col(col), F.sum(col).over(Window.partitionBy())), 2)
    )


def pareto_summary(pareto: DataFrame) -> DataFrame:
    """Products, revenue and their shares per ABC class."""
    per = pareto.groupBy("pareto_segment").agg(
        F.count(F.lit(1)).alias("products"), F.sum("total_revenue").cast("decimal(20,2)").alias("revenue")
    )
    return _share_pct(_share_pct(per, "products", "product_pct"), "revenue", "revenue_pct")


def pareto_category_mix(pareto: DataFrame) -> DataFrame:
    """Class A products against all products per category (NULL is a group)."""
    return pareto.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("pareto_segment") == "A").alias("class_a_products")
    ).withColumn("class_a_pct", pct("class_a_products", "products"))


def pareto_cross(
    enriched_items: DataFrame, enriched_orders: DataFrame, pareto: DataFrame, customer_pareto: DataFrame
) -> DataFrame:
    """Class A products bought by class A buyers: distinct orders and item revenue.

    Both class lists only filter, so they are semi-joins.
    """
    items = enriched_items.select("order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("item_total"))
    with_buyer = items.join(enriched_orders.select("order_id", "customer_unique_id"), "order_id")
    class_a_products = pareto.filter(F.col("pareto_segment") == "A").select("product_id")
    class_a_buyers = customer_pareto.filter(F.col("pareto_segment") == "A").select("customer_unique_id")
    return (
        with_buyer.join(class_a_products, "product_id", "left_semi")
        .join(class_a_buyers, "customer_unique_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("item_total").alias("revenue"))
    )


def revenue_bridge(payments: DataFrame, orders: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """The three revenue figures per order month and what lies between them.

    ``payments`` less ``outside_reports`` (orders that the reports leave out)
    less ``overpaid`` plus ``underpaid`` is ``gross_order_value``, which is
    ``price`` plus ``freight``. Missing money counts as 0; payments of unknown
    and undated orders share a month of NULL.
    """
    nothing = F.lit(0).cast("decimal(20,2)")
    money = lambda c: F.coalesce(F.col(c).cast("decimal(20,2)"), nothing)
    paid = payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("payments"))
    reported = enriched_orders.select("order_id", F.lit(True).alias("reported"))
    received = paid.join(orders.select("order_id", "order_date"), "order_id", "left").join(reported, "order_id", "left").select(
        year_month("order_date").alias("year_month"), "payments",
        F.when(F.col("reported").isNull(), F.col("payments")).alias("outside_reports"),
    )
    difference = money("total_payment_value") - money("total_price") - money("total_freight_value")
    sold = enriched_orders.select(
        year_month("order_date").alias("year_month"),
        F.greatest(difference, nothing).alias("overpaid"), F.greatest(-difference, nothing).alias("underpaid"),
        (money("total_price") + money("total_freight_value")).alias("gross_order_value"),
        money("total_freight_value").alias("freight"), money("total_price").alias("price"),
        (difference != 0).cast("long").alias("mismatched_orders"),
        F.col("payment_count").isNull().cast("long").alias("unpaid_orders"),
    )
    amounts = ["payments", "outside_reports", "overpaid", "underpaid", "gross_order_value", "freight", "price"]
    return received.unionByName(sold, allowMissingColumns=True).groupBy("year_month").agg(
        *[F.coalesce(F.sum(c).cast("decimal(20,2)"), nothing).alias(c) for c in amounts],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("mismatched_orders", "unpaid_orders")],
    )


def freight_free_threshold(enriched_orders: DataFrame, limits: list[int]) -> DataFrame:
    """Orders and their value on either side of each candidate limit for free
    freight, the freight that the offer would waive, and the orders just below
    a limit whose buyers could take more goods instead of paying freight."""
    price, freight = (F.coalesce(c, F.lit(0)).alias(c) for c in ("total_price", "total_freight_value"))
    orders = enriched_orders.select(price, freight)

    def reached(value):
        return F.size(F.filter(F.lit(sorted(limits)), lambda limit: limit <= value))

    # Orders that reach the same limits, without and with freight, count alike
    # at every limit: a few rows stand for all orders.
    alike = orders.groupBy(
        reached(F.col("total_price")).alias("alone"), reached(F.col("total_price") + F.col("total_freight_value")).alias("with_freight")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("price"), F.sum("total_freight_value").alias("freight"))
    candidates = orders.sparkSession.createDataFrame(list(enumerate(sorted(limits), 1)), "position int, free_from int")
    above = F.col("alone") >= F.col("position")
    near = ~above & (F.col("with_freight") >= F.col("position"))

    def total(column, when):
        return F.coalesce(F.sum(F.when(when, column)), F.lit(0))

    return (
        candidates.join(alike, F.lit(True), "left").groupBy("free_from").agg(
            total(F.col("orders"), above).alias("orders_above"), total(F.col("orders"), ~above).alias("orders_below"),
            total(F.col("price"), above).cast("decimal(20,2)").alias("price_above"),
            total(F.col("price"), ~above).cast("decimal(20,2)").alias("price_below"),
            total(F.col("freight"), above).cast("decimal(20,2)").alias("freight_waived"),
            total(F.col("orders"), near).alias("near_orders"),
            total(F.col("free_from") * F.col("orders") - F.col("price"), near).cast("decimal(20,2)").alias("near_gap"),
        )
        .select(
            "free_from", "orders_above", "orders_below", "price_above", "price_below",
            safe_div(F.col("price_above").cast("double"), "orders_above").alias("average_above"),
            safe_div(F.col("price_below").cast("double"), "orders_below").alias("average_below"),
            "freight_waived", "near_orders", "near_gap",
        )
    )
