"""What happens within sessions on the way to a purchase.

Input rows are sessionized and carry ``event_type``, ``event_time``, ``event_time_kst`` and
``session_id``.  Case and white space around an event type do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.time import iso_week, iso_year

VIEW, CART, REMOVE, PURCHASE = "view", "cart", "remove_from_cart", "purchase"


def step(event_type: str = "event_type") -> Column:
    """The event type without differences of case and surrounding white space."""
    return F.lower(F.regexp_replace(event_type, r"^\s+|\s+$", ""))


def weekly_funnel(sessionized: DataFrame) -> DataFrame:
    """Per ISO week, the sessions that begin in it and how many view, then fill the cart, then buy.

    Each step must come at or after the one before.  The first view, the first cart event
    from then on and the last purchase decide, so every step is a partial aggregate and a
    session of any length is never sorted or held in one task.
    """
    rows = sessionized.select("session_id", "event_time", "event_time_kst", step().alias("step"))
    viewed = rows.groupBy("session_id").agg(
        F.min("event_time_kst").alias("begin"),
        F.min(F.when(F.col("step") == VIEW, F.col("event_time"))).alias("view"),
        F.max(F.when(F.col("step") == PURCHASE, F.col("event_time"))).alias("purchase"),
    )
    carts = rows.where(F.col("step") == CART).select("session_id", "event_time").distinct()
    carted = carts.join(viewed.where("view is not null").select("session_id", "view"), "session_id").where("event_time >= view")
    carted = carted.groupBy("session_id").agg(F.min("event_time").alias("cart"))
    each = viewed.join(carted, "session_id", "left")
    day = F.to_date("begin")
    report = each.groupBy(iso_year(day).alias("iso_year"), iso_week(day).alias("week_number")).agg(
        F.count("*").alias("sessions"), F.count("view").alias("viewed"), F.count("cart").alias("carted"),
        F.count(F.when(F.col("purchase") >= F.col("cart"), 1)).alias("purchased"),
    )
    return report.orderBy("iso_year", "week_number")


def viewed_then_bought(sessionized: DataFrame) -> DataFrame:
    """How many sessions view one product and buy another at or after that time.

    Sessions are reduced to the first view and the last purchase of each product first:
    whether one follows the other depends on these two times alone.  The views of a session
    meet only its own purchases.
    """
    rows = sessionized.where("user_id is not null and product_id is not null").select("session_id", "product_id", "event_time", step().alias("step"))
    each = rows.groupBy("session_id", "product_id").agg(
        F.min(F.when(F.col("step") == VIEW, F.col("event_time"))).alias("viewed"),
        F.max(F.when(F.col("step") == PURCHASE, F.col("event_time"))).alias("bought"),
    )
    views = each.where("viewed is not null").select("session_id", F.col("product_id").alias("viewed_product_id"), "viewed")
    buys = each.where("bought is not null").select("session_id", F.col("product_id").alias("bought_product_id"), "bought")
    pairs = views.join(buys, "session_id").where("viewed_product_id <> bought_product_id and bought >= viewed")
    pairs = pairs.groupBy("viewed_product_id", "bought_product_id").agg(F.count("*").alias("sessions"))
    return pairs.join(views.groupBy("viewed_product_id").agg(F.count("*").alias("viewing_sessions")), "viewed_product_id").select(
        "viewed_product_id", "bought_product_id", "sessions", "viewing_sessions"
    )


def abandoned_carts(sessionized: DataFrame) -> DataFrame:
    """Products that a user put into the cart and neither bought nor removed at or after that time."""
    rows = sessionized.where("user_id is not null and product_id is not null").select("user_id", "product_id", "event_time", "session_id", step().alias("step"))
    last = F.max(F.when(F.col("step") == CART, F.struct("event_time", "session_id"))).alias("cart")
    settled = F.max(F.when(F.col("step").isin(PURCHASE, REMOVE), F.col("event_time"))).alias("settled")
    each = rows.groupBy("user_id", "product_id").agg(last, settled)
    open_ = each.where("cart is not null and (settled is null or settled < cart.event_time)")
    return open_.select("user_id", "product_id", F.col("cart.event_time").alias("last_cart_time"), "cart.session_id")
