"""Who comes back: by the ratings of the sellers they met first, and by how
they paid for their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import safe_div


def seller_rating_loyalty(enriched_items: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Rating and share of returning buyers per seller, and how the two
    correlate over all sellers. A buyer returns with any later order."""
    orders = enriched_orders.where("order_date IS NOT NULL").select(
        "order_id", "order_date", "customer_unique_id", "avg_score"
    )
    sold = enriched_items.select("seller_id", "order_id").distinct().join(orders, "order_id")
    ratings = sold.groupBy("seller_id").agg(F.avg("avg_score").alias("avg_review"))
    last = orders.groupBy("customer_unique_id").agg(F.max("order_date").alias("last_date"))
    first = sold.groupBy("seller_id", "customer_unique_id").agg(F.min("order_date").alias("first_date"))
    buyers = first.join(last, "customer_unique_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("last_date") > F.col("first_date")).alias("returned_buyers")
    )
    sellers = ratings.join(buyers, "seller_id").withColumn("repeat_rate", safe_div("returned_buyers", "buyers"))
    rated = sellers.where("avg_review IS NOT NULL").agg(
        F.corr("avg_review", "repeat_rate").alias("r"), F.stddev_pop("avg_review").alias("a"), F.stddev_pop("repeat_rate").alias("b")
    )
    correlation = rated.select(F.when((F.col("a") > 0) & (F.col("b") > 0), F.col("r")).alias("correlation"))
    return sellers.crossJoin(F.broadcast(correlation)).select(
        "seller_id", "avg_review", "buyers", "returned_buyers", "repeat_rate", "correlation"
    )


def cohort_payment_mix(customer_dim: DataFrame, enriched_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How each monthly cohort paid on its first day, and who of them returned."""
    people = customer_dim.where("customer_unique_id IS NOT NULL AND first_order_date IS NOT NULL").select(
        "customer_unique_id", "first_order_date", (F.col("last_order_date") > F.col("first_order_date")).alias("returned")
    )
    first_orders = enriched_orders.select("order_id", "customer_unique_id", "order_date").join(
        people, "customer_unique_id"
    ).where("order_date = first_order_date")
    key = ["cohort_month", "payment_type", "in_instalments"]
    paid = first_orders.join(payments, "order_id").select(
        F.trunc("first_order_date", "month").alias("cohort_month"), "payment_type",
        F.coalesce(F.col("payment_installments") > 1, F.lit(False)).alias("in_instalments"),
        "customer_unique_id", "returned", "payment_value",
    )
    # One row per buyer and way of paying, so that buyers are counted once in each.
    mix = paid.groupBy(*key, "customer_unique_id", "returned").agg(F.sum("payment_value").alias("value")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("payment_value"),
        F.count_if("returned").alias("returned_buyers"),
    )
    totals = mix.groupBy("cohort_month").agg(F.sum("payment_value").alias("of_cohort"))
    return mix.join(F.broadcast(totals), "cohort_month").select(
        *key, "buyers", "payment_value", safe_div("payment_value", "of_cohort").alias("value_share"),
        "returned_buyers", safe_div("returned_buyers", "buyers").alias("return_rate"),
    )
