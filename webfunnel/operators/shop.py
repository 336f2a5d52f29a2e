"""What happens to products: the funnel of each product, and carts left behind.

The items table has one row per shop hit with the products it lists. A session
is a ``user_pseudo_id`` with a ``ga_session_id``; rows lacking either belong to
none. Hits are reduced to one row per session before sessions are put together,
so a cookie shared by many visitors never lands in one task as raw hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.functions.columns import bag_first, half_up

SESSION = ["user_pseudo_id", "ga_session_id"]
VIEW_EVENT, CART_EVENT, CHECKOUT_EVENT = "view_item", "add_to_cart", "begin_checkout"


def _in_sessions(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())


def _listed_products() -> Column:
    """Distinct product ids that a hit lists, in code-point order; NULL ids left out."""
    ids = F.transform("items", lambda i: i["item_id"])
    return F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))


def product_funnel(items: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions that view, put in the cart, check out and buy each product,
    counted independently, with units and revenue sold.

    An order is a session's transaction id; of its purchase hits, which a page
    reload repeats, only the earliest counts. Products that are listed on a
    purchase without an order still have a row, with zeros.
    """
    events = [VIEW_EVENT, CART_EVENT, CHECKOUT_EVENT, cfg.purchase_event]
    hits = _in_sessions(items).where(F.col("event_name").isin(events))
    listed = hits.select(*SESSION, "event_name", F.explode(_listed_products()).alias("item_id")).select(
        *SESSION,
        "item_id",
        *[(F.col("event_name") == e).alias(e) for e in events[:3]],
        F.lit(False).alias("bought"),
        F.lit(0).cast("long").alias("units"),
        F.lit(0.0).alias("revenue"),
    )
    orders = (
        hits.where((F.col("event_name") == cfg.purchase_event) & F.col("transaction_id").isNotNull())
        .groupBy(*SESSION, "transaction_id")
        .agg(F.min(F.struct("event_timestamp", "items")).alias("first"))
    )
    quantity = F.coalesce("item.quantity", F.lit(1))
    sold = (
        orders.select(*SESSION, F.explode("first.items").alias("item"))
        .where(F.col("item.item_id").isNotNull())
        .select(
            *SESSION,
            F.col("item.item_id").alias("item_id"),
            *[F.lit(False).alias(e) for e in events[:3]],
            F.lit(True).alias("bought"),
            quantity.alias("units"),
            (F.coalesce("item.price", F.lit(0.0)) * quantity).alias("revenue"),
        )
    )
    flags = [*events[:3], "bought"]
    per_session = (
        listed.unionByName(sold)
        .groupBy("item_id", *SESSION)
        .agg(*[F.bool_or(f).alias(f) for f in flags], F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    names = ["viewed_sessions", "cart_sessions", "checkout_sessions", "purchased_sessions"]
    return per_session.groupBy("item_id").agg(
        *[F.count_if(f).alias(n) for f, n in zip(flags, names)],
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def abandoned_carts(events: DataFrame, items: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signed-in customers whose latest cart was not followed by a purchase,
    with the products in it.

    A session belongs to a customer when its hits carry one ``user_id`` and no
    other. Any later purchase of the customer, in whichever session, settles
    the cart.
    """
    session_id = bag_first("event_params", cfg.session_id_key, "int_value").alias("ga_session_id")
    owners = (
        _in_sessions(events.where(F.col("user_id").isNotNull()).select("user_pseudo_id", session_id, "user_id"))
        .groupBy(*SESSION)
        .agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("other"))
        .where(F.col("user_id") == F.col("other"))
        .drop("other")
    )
    products = _listed_products()
    in_cart = F.col("event_name").isin(CART_EVENT, CHECKOUT_EVENT) & (F.size(products) > 0)
    carts = (
        _in_sessions(items)
        .where(F.col("event_name").isin(CART_EVENT, CHECKOUT_EVENT, cfg.purchase_event))
        .groupBy(*SESSION)
        .agg(
            F.max(F.when(in_cart, F.struct("event_timestamp", "event_name", products.alias("item_ids")))).alias("cart"),
            F.max(F.when(F.col("event_name") == cfg.purchase_event, F.col("event_timestamp"))).alias("purchase"),
        )
    )
    latest = carts.join(owners, SESSION).groupBy("user_id").agg(F.max("cart").alias("cart"), F.max("purchase").alias("purchase"))
    left = F.col("cart").isNotNull() & (F.col("purchase").isNull() | (F.col("purchase") < F.col("cart.event_timestamp")))
    return latest.where(left).select(
        "user_id",
        F.col("cart.event_timestamp").alias("cart_time"),
        F.col("cart.event_name").alias("last_step"),
        F.col("cart.item_ids").alias("item_ids"),
    )


def product_recommendations(items: DataFrame, k: int = 5, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each product viewed, the ``k`` other products (and ties) chosen in most
    of the sessions that view it, with their share of those sessions.

    A session chooses what it puts in the cart, checks out or buys, before or after
    the view. Product ids are compared in upper case without outer spaces. Only the
    products of one session are paired, once each, and counts are combined before
    they are shuffled by product.
    """
    events = [VIEW_EVENT, CART_EVENT, CHECKOUT_EVENT, cfg.purchase_event]
    listed = _in_sessions(items).where(F.col("event_name").isin(events))
    listed = listed.select(*SESSION, "event_name", F.explode(_listed_products()).alias("item_id"))
    listed = listed.withColumn("item_id", F.upper(F.trim("item_id"))).where("item_id <> ''")
    products = listed.groupBy(*SESSION, "item_id").agg(
        F.bool_or(F.col("event_name") == VIEW_EVENT).alias("viewed"), F.bool_or(F.col("event_name") != VIEW_EVENT).alias("chosen")
    )
    viewed = products.where("viewed").select(*SESSION, "item_id")
    chosen = products.where("chosen").select(*SESSION, F.col("item_id").alias("recommended_item_id"))
    pairs = viewed.join(chosen, SESSION).where("item_id <> recommended_item_id")
    counts = pairs.groupBy("item_id", "recommended_item_id").agg(F.count(F.lit(1)).alias("sessions"))
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("item_id").orderBy(F.desc("sessions")))).where(F.col("rank") <= k)
    totals = viewed.groupBy("item_id").agg(F.count(F.lit(1)).alias("total"))
    share = half_up(F.lit(100) * F.col("sessions"), F.col("total"), 2)
    return ranked.join(totals, "item_id").select("item_id", "recommended_item_id", "rank", "sessions", share.alias("share"))
