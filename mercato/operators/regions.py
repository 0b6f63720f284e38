"""Regional analyses: where buyers move, how lanes between states perform and
which categories a state buys less of than the market suggests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import safe_div, ts_ntz
from mercato.operators.facts import delivery_days, is_on_time

EARTH_RADIUS_KM = 6371.0


def customer_state_migration(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers per (from_state, to_state): the state of their last order, and
    that of their latest order placed from another one."""
    orders = order_headers.select(
        "order_id", F.trim("customer_id").alias("customer_id"), ts_ntz("order_purchase_timestamp").alias("placed_at")
    ).where("placed_at IS NOT NULL")
    people = customers.where("customer_unique_id IS NOT NULL AND state IS NOT NULL")
    # One row per person and state first, so a person's list is as short as the list of states.
    latest = (
        orders.join(people.select("customer_id", "customer_unique_id", "state"), "customer_id")
        .groupBy("customer_unique_id", "state")
        .agg(F.max(F.struct("placed_at", "order_id")).alias("latest"))
        .groupBy("customer_unique_id")
        .agg(F.sort_array(F.collect_list(F.struct("latest", "state")), asc=False).alias("states"))
    )
    moved = latest.where(F.size("states") > 1)
    return moved.groupBy(
        F.col("states")[1]["state"].alias("from_state"), F.col("states")[0]["state"].alias("to_state")
    ).agg(F.count(F.lit(1)).alias("buyers"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere, by the haversine formula; NULL without both points."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    a = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def delivery_lanes(enriched_items: DataFrame, enriched_orders: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Speed, lateness, distance and freight per lane from seller state to
    customer state. A shipment is what one seller sends for one delivered order."""
    shipments = enriched_items.groupBy("order_id", "seller_id").agg(
        F.first("seller_state").alias("seller_state"), F.first("seller_zip_code").alias("seller_zip"),
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
    )
    delivered = enriched_orders.where("order_status = 'delivered' AND delivered_customer_date IS NOT NULL").select(
        "order_id", F.col("state").alias("customer_state"), F.col("zip_code").alias("customer_zip"),
        delivery_days().alias("days"), is_on_time().alias("on_time"),
    )
    points = {
        side: geolocation.select(F.col("zip_code").alias(f"{side}_zip"), F.struct("latitude", "longitude").alias(side))
        for side in ("seller", "customer")
    }
    placed = shipments.join(delivered, "order_id").join(points["seller"], "seller_zip", "left")
    placed = placed.join(points["customer"], "customer_zip", "left")
    distance = great_circle_km(
        F.col("seller.latitude"), F.col("seller.longitude"), F.col("customer.latitude"), F.col("customer.longitude")
    )
    money = "decimal(20,2)"
    return placed.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(distance).alias("mean_distance_km"),
        F.avg("days").alias("mean_delivery_days"),
        F.avg(F.when(F.col("on_time"), 0.0).otherwise(1.0)).alias("late_rate"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(money).alias("price"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast(money).alias("freight"),
    ).withColumn("freight_rate", safe_div("freight", "price"))


def untapped_markets(enriched_items: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Each state's revenue per category against what the state's and the
    category's shares of the whole market suggest."""
    orders = enriched_orders.where("state IS NOT NULL").select("order_id", "state", "customer_unique_id")
    revenue = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    sales = enriched_items.where("product_category_english IS NOT NULL").select(
        "order_id", F.col("product_category_english").alias("product_category"), revenue.alias("revenue")
    )
    pairs = sales.join(orders, "order_id").groupBy("state", "product_category").agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("customer_unique_id").alias("buyers")
    )
    # As many rows as there are states and categories.
    states = pairs.groupBy("state").agg(F.sum("revenue").alias("of_state"))
    categories = pairs.groupBy("product_category").agg(F.sum("revenue").alias("of_category"))
    total = pairs.agg(F.sum("revenue").alias("of_all"))
    grid = states.crossJoin(F.broadcast(categories)).crossJoin(F.broadcast(total))
    expected = safe_div(F.col("of_state").cast("double") * F.col("of_category").cast("double"), "of_all")
    return grid.join(pairs, ["state", "product_category"], "left").select(
        "state", "product_category",
        F.coalesce("revenue", F.lit(0)).cast("decimal(21,2)").alias("revenue"),
        expected.alias("expected_revenue"),
        (expected - F.coalesce("revenue", F.lit(0)).cast("double")).alias("gap"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
    )


def delivery_promise(enriched_items: DataFrame, enriched_orders: DataFrame, kept_percent: int = 95) -> DataFrame:
    """The shortest promise per lane, in days from the order, that
    ``kept_percent`` percent of its shipments would have kept, next to the mean
    promise and the share that kept it. A delivery counts by midnight at the
    start of the promised day."""
    shipments = enriched_items.select("order_id", "seller_id", "seller_state").distinct()
    delivered_at = F.col("delivered_customer_date")
    delivered = enriched_orders.where(
        "order_status = 'delivered' AND delivered_customer_date IS NOT NULL AND order_date IS NOT NULL"
    ).select(
        "order_id", F.col("state").alias("customer_state"), is_on_time().alias("on_time"),
        F.datediff("estimated_delivery_date", "order_date").alias("promised"),
        F.greatest(F.lit(0), delivery_days() + (delivered_at > F.to_date(delivered_at).cast("timestamp_ntz")).cast("int")).alias("needed"),
    )
    # One row per lane and number of days, so the window below orders few rows.
    lane = ["seller_state", "customer_state"]
    by_days = shipments.join(delivered, "order_id").groupBy(*lane, "needed").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if("on_time").alias("kept"),
        F.sum("promised").alias("promised"), F.count("promised").alias("promises"),
    )
    whole = Window.partitionBy(*lane)
    kept_by_then = F.sum("shipments").over(whole.orderBy("needed")) * 100
    enough = kept_by_then >= F.sum("shipments").over(whole) * kept_percent
    return by_days.withColumn("enough", enough).groupBy(*lane).agg(
        F.sum("shipments").alias("shipments"),
        safe_div(F.sum("promised"), F.sum("promises")).cast("double").alias("promised_days"),
        (F.sum("kept") / F.sum("shipments")).alias("kept_rate"),
        F.min(F.when(F.col("enough"), F.col("needed"))).alias("proposed_days"),
    )
