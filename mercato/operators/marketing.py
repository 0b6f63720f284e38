"""Marketing marts: category and state performance, market baskets and the
analyses built on product pairs.

Pair generation is bounded per order (at most a few dozen lines), so the
self-joins on the order id cannot explode on a hot key; products seen in
fewer orders than the minimum pair count are dropped before pairing, which
is lossless because every pair count is at most either product's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import date_key, scalar, year_month
from mercato.functions.ids import full_id, short_id, with_full_ids, with_short_ids
from mercato.functions.ranking import asc, desc, rank_within
from mercato.session import checkpointed


def category_performance(enriched_items: DataFrame) -> DataFrame:
    """Per (English category, order month), NULL category kept as a group."""
    line_total = F.col("price") + F.col("freight_value")
    return (
        enriched_items.select(
            F.col("product_category_english").alias("product_category"),
            year_month("order_date").alias("year_month"),
            "order_date", "order_id", "price", "freight_value", line_total.alias("_line"),
        )
        .groupBy("product_category", "year_month")
        .agg(
            F.min("order_date").alias("_first_day"),
            F.count(F.lit(1)).alias("total_items_sold"),
            F.count_distinct(short_id("order_id")).alias("total_orders"),
            F.sum("price").alias("total_price"),
            F.sum("freight_value").alias("total_freight"),
            F.avg(F.col("_line").cast("double")).alias("average_item_value"),
        )
        .select(
            "product_category", "year_month", date_key("_first_day").alias("month_date_key"),
            "total_items_sold", "total_orders", "total_price", "total_freight",
            (F.col("total_price") + F.col("total_freight")).alias("total_revenue"),
            "average_item_value",
        )
    )


def geo_performance(enriched_orders: DataFrame) -> DataFrame:
    """Per (customer state, order month). Enriched orders are one row per
    order, so order counts need no distinct aggregation."""
    return (
        enriched_orders.withColumn("year_month", year_month("order_date"))
        .groupBy("state", "year_month")
        .agg(
            F.min("order_date").alias("_first_day"),
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
            F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
            F.count_distinct("city").alias("unique_cities"),
            F.sum("total_price").cast("decimal(20,2)").alias("total_price"),
            F.sum("total_freight_value").cast("decimal(20,2)").alias("total_freight"),
            F.sum("total_payment_value").cast("decimal(20,2)").alias("total_payment_value"),
            F.avg(F.col("total_payment_value").cast("double")).alias("average_order_value"),
            F.sum("review_count").alias("total_reviews"),
            F.avg("avg_score").alias("average_review_score"),
        )
        .select(
            "state", "year_month", date_key("_first_day").alias("month_date_key"),
            "total_orders", "delivered_orders", "canceled_orders", "unique_cities",
            "total_price", "total_freight",
            (F.col("total_price") + F.col("total_freight")).alias("total_revenue"),
            "total_payment_value", "average_order_value", "total_reviews", "average_review_score",
        )
    )


def baskets(enriched_items: DataFrame) -> DataFrame:
    """Distinct (order, product), as short ids and dealt by order, with the
    product's English category."""
    lines = enriched_items.select("order_id", "product_id", "product_category_english")
    return with_short_ids(lines, "order_id", "product_id").repartition("order_id").distinct()


def market_basket(enriched_items: DataFrame, min_pair_count: int = 5) -> DataFrame:
    """Product pairs (a < b) sharing at least ``min_pair_count`` orders, with
    support, both confidences and lift."""
    lines = baskets(enriched_items)
    n_orders = scalar(lines, F.count_distinct("order_id"))
    product_orders = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.max("product_category_english").alias("_category")
    )
    frequent = product_orders.filter(F.col("_orders") >= min_pair_count)
    kept = lines.select("order_id", "product_id").join(
        frequent.select("product_id"), "product_id", "left_semi"
    )
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .filter(full_id("product_a") < full_id("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .filter(F.col("pair_count") >= min_pair_count)
    )
    pa = frequent.select(
        F.col("product_id").alias("product_a"), F.col("_category").alias("category_a"),
        F.col("_orders").alias("product_a_order_count"),
    )
    pb = frequent.select(
        F.col("product_id").alias("product_b"), F.col("_category").alias("category_b"),
        F.col("_orders").alias("product_b_order_count"),
    )
    n = n_orders.cast("double")
    pair = F.col("pair_count").cast("double")
    na, nb = F.col("product_a_order_count").cast("double"), F.col("product_b_order_count").cast("double")
    return (
        with_full_ids(pairs.join(pa, "product_a").join(pb, "product_b"), "product_a", "product_b")
        .select(
            "product_a", "product_b", "category_a", "category_b", "pair_count",
            "product_a_order_count", "product_b_order_count",
            F.round(F.lit(100.0) * pair / n, 4).alias("support_pct"),
            F.round(F.lit(100.0) * pair / na, 2).alias("confidence_a_to_b_pct"),
            F.round(F.lit(100.0) * pair / nb, 2).alias("confidence_b_to_a_pct"),
            F.round(pair * n / (na * nb), 2).alias("lift"),
        )
    )


def product_recommendations(basket: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` partners per product, by lift, then confidence, then the
    smaller partner id; both directions of every pair are read.

    The top-k filter on a ``row_number`` window is planned as a group limit,
    so each map task ships at most ``k`` rows per product to the shuffle.
    """
    forward = basket.select(
        F.col("product_a").alias("product_id"), F.col("product_b").alias("recommended_product_id"),
        "lift", F.col("confidence_a_to_b_pct").alias("confidence_pct"),
    )
    backward = basket.select(
        F.col("product_b").alias("product_id"), F.col("product_a").alias("recommended_product_id"),
        "lift", F.col("confidence_b_to_a_pct").alias("confidence_pct"),
    )
    w = Window.partitionBy("product_id").orderBy(
        F.col("lift").desc(), F.col("confidence_pct").desc(), F.col("recommended_product_id").asc()
    )
    return (
        forward.unionByName(backward)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("product_id", "recommended_product_id", "lift", "confidence_pct",
                F.col("rank").cast("int").alias("rank"))
    )


def basket_affinity(basket: DataFrame) -> DataFrame:
    """Every pair under each kind it meets: bundle (lift > 2), cross-category
    (both categories known and different), upsell (same known category, lift > 1)."""
    known = F.col("category_a").isNotNull() & F.col("category_b").isNotNull()
    kinds = {
        "bundle": F.col("lift") > 2,
        "cross_category": known & (F.col("category_a") != F.col("category_b")),
        "upsell": known & (F.col("category_a") == F.col("category_b")) & (F.col("lift") > 1),
    }
    cols = ["product_a", "product_b", "category_a", "category_b", "pair_count", "lift"]
    parts = [basket.filter(cond).select(F.lit(kind).alias("kind"), *cols) for kind, cond in kinds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purchase_sequences(
    enriched_items: DataFrame, enriched_orders: DataFrame, within_days: int = 7
) -> DataFrame:
    """Product A in one order, then product B in a later order of the same
    person 1 to ``within_days`` days after.

    The range condition becomes an equi-join: each (person, day, product) is
    expanded to the ``within_days`` later days it can pair with, so a person
    with many orders is split by day rather than joined as one group; orders
    are first counted per (person, day, product), so pairs are generated per
    day and product, not per order.
    """
    bought = (
        enriched_items.select("order_id", "product_id")
        .join(enriched_orders.select("order_id", "customer_unique_id", "order_date"), "order_id")
        .distinct()
        .groupBy("customer_unique_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    first = bought.select(
        "customer_unique_id",
        F.explode(F.sequence(F.date_add("order_date", 1), F.date_add("order_date", within_days))).alias("_day"),
        F.col("product_id").alias("first_product"),
        F.col("_orders").alias("_first_orders"),
    )
    later = bought.select(
        "customer_unique_id", F.col("order_date").alias("_day"),
        F.col("product_id").alias("next_product"), F.col("_orders").alias("_next_orders"),
    )
    per_person = (
        first.join(later, ["customer_unique_id", "_day"])
        .groupBy("first_product", "next_product", "customer_unique_id")
        .agg(F.sum(F.col("_first_orders") * F.col("_next_orders")).alias("_occ"))
    )
    return per_person.groupBy("first_product", "next_product").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_occ").cast("bigint").alias("occurrences")
    )


def category_basket(enriched_items: DataFrame) -> DataFrame:
    """Distinct orders containing both categories of a pair (a < b)."""
    cats = (
        enriched_items.filter(F.col("product_category_english").isNotNull())
        .select("order_id", F.col("product_category_english").alias("c"))
        .distinct()
    )
    a = cats.select("order_id", F.col("c").alias("category_a"))
    b = cats.select("order_id", F.col("c").alias("category_b"))
    return (
        a.join(b, "order_id")
        .filter(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def monthly_product_rank_change(enriched_items: DataFrame) -> DataFrame:
    """Each product's revenue rank within its order month and its rank in the
    calendar month before (NULL when it sold nothing then)."""
    monthly = enriched_items.groupBy(
        "product_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    ranked = rank_within(monthly, "month", [desc("revenue"), asc("product_id")], "revenue_rank")
    previous = ranked.select(
        "product_id", F.add_months("month", 1).alias("month"), F.col("revenue_rank").alias("previous_rank")
    )
    return ranked.join(previous, ["product_id", "month"], "left").select(
        "product_id", "month", "revenue", "revenue_rank", "previous_rank",
        (F.col("previous_rank") - F.col("revenue_rank")).cast("int").alias("rank_change"),
    )


def segment_baskets(enriched_items: DataFrame, enriched_orders: DataFrame, rfm: DataFrame) -> DataFrame:
    """Category pairs in the orders of each RFM segment, with support,
    confidences and lift, next to the lift over all segments."""
    orders = enriched_orders.select("order_id", "customer_unique_id").join(
        rfm.select("customer_unique_id", "rfm_segment"), "customer_unique_id"
    )
    category = F.col("product_category_english")
    baskets = enriched_items.where(category.isNotNull()).groupBy("order_id").agg(F.collect_set(category).alias("held"))

    def found(a, b):
        text = "string"
        return F.struct(a.cast(text).alias("category_a"), b.cast(text).alias("category_b"))

    # Each basket counts for itself, for its categories and for their pairs, so
    # one aggregate gives all counts; a basket holds a few categories.
    none, held = F.lit(None), F.col("held")
    pairs = F.flatten(F.transform(held, lambda a: F.transform(F.filter(held, lambda b: a < b), lambda b: found(a, b))))
    counted = F.concat(F.array(found(none, none)), F.transform(held, lambda a: found(a, none)), pairs)
    counts = checkpointed(
        baskets.join(orders, "order_id").select("rfm_segment", F.inline(counted))
        .groupBy("rfm_segment", "category_a", "category_b").agg(F.count(F.lit(1)).alias("n"))
    )

    def with_lift(counts: DataFrame) -> DataFrame:
        single = counts.where("category_a IS NOT NULL AND category_b IS NULL")
        pairs = (
            counts.where("category_b IS NOT NULL").withColumnRenamed("n", "pair_orders")
            .join(single.select("rfm_segment", "category_a", F.col("n").alias("n_a")), ["rfm_segment", "category_a"])
            .join(single.select("rfm_segment", F.col("category_a").alias("category_b"), F.col("n").alias("n_b")), ["rfm_segment", "category_b"])
            .join(counts.where("category_a IS NULL").select("rfm_segment", F.col("n").alias("n_all")), "rfm_segment")
        )
        return pairs.withColumn("lift", F.col("pair_orders") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b")))

    market = counts.groupBy("category_a", "category_b").agg(F.sum("n").alias("n")).withColumn("rfm_segment", F.lit("all"))
    market = with_lift(market).select("category_a", "category_b", F.col("lift").alias("market_lift"))
    hundred = F.col("pair_orders") * 100.0
    return with_lift(counts).join(market, ["category_a", "category_b"]).select(
        "rfm_segment", "category_a", "category_b", "pair_orders", (hundred / F.col("n_all")).alias("support_pct"),
        (hundred / F.col("n_a")).alias("confidence_a_to_b_pct"), (hundred / F.col("n_b")).alias("confidence_b_to_a_pct"),
        "lift", "market_lift",
    )
