"""Purchase funnel: of the users who viewed an item, how many put it in the cart and bought it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.ingest import BEHAVIOR_EVENTS_SQL
from shoplens.sources.lines import behavior_events
from shoplens.sources.tables import read_lines


def purchase_funnel(events: DataFrame) -> DataFrame:
    """``item_id, viewers, carters, buyers`` from ``events (seq, item_id, user_id, behavior, event_time)``.

    Steps count in the order view, cart, purchase, with anything in between and no time limit.  A user did
    all three if some cart event lies between the first view and the last purchase.  Rows
    are dealt by item and user, so a popular item is spread over many tasks.
    """
    behavior, at = F.col("behavior"), F.struct("event_time", "seq")
    pair = Window.partitionBy("item_id", "user_id")
    steps = events.where(behavior.isin("pv", "cart", "buy")).select(
        "item_id", "user_id", F.when(behavior == "cart", at).alias("carted"),
        F.min(F.when(behavior == "pv", at)).over(pair).alias("viewed"),
        F.max(F.when(behavior == "buy", at)).over(pair).alias("bought"))
    in_cart = F.coalesce(F.col("carted") > F.col("viewed"), F.lit(False))
    users = steps.where(F.col("viewed").isNotNull()).groupBy("item_id", "user_id").agg(
        F.max(in_cart).alias("carter"),
        F.max(in_cart & F.coalesce(F.col("carted") < F.col("bought"), F.lit(False))).alias("buyer"))
    return users.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), F.count_if("carter").alias("carters"),
                                        F.count_if("buyer").alias("buyers"))


def item_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Viewers, carters and buyers of every item with a view."""
    return purchase_funnel(behavior_events(read_lines(spark, root, "behavior_log")))


# Result SQL (DuckDB): every later cart event and purchase looked up by joins.
ITEM_PURCHASE_FUNNEL_SQL = f"""
WITH e AS (SELECT *, (event_time, seq) AS at FROM ({BEHAVIOR_EVENTS_SQL})),
carts AS (SELECT DISTINCT c.item_id, c.user_id, c.at
          FROM e v JOIN e c ON v.item_id = c.item_id AND v.user_id = c.user_id AND c.at > v.at
          WHERE v.behavior = 'pv' AND c.behavior = 'cart'),
buys AS (SELECT DISTINCT b.item_id, b.user_id
         FROM carts c JOIN e b ON b.item_id = c.item_id AND b.user_id = c.user_id AND b.at > c.at
         WHERE b.behavior = 'buy')
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers,
       coalesce(any_value(c.n), 0) AS carters, coalesce(any_value(b.n), 0) AS buyers
FROM e v
LEFT JOIN (SELECT item_id, count(DISTINCT user_id) AS n FROM carts GROUP BY item_id) c ON c.item_id = v.item_id
LEFT JOIN (SELECT item_id, count(*) AS n FROM buys GROUP BY item_id) b ON b.item_id = v.item_id
WHERE v.behavior = 'pv' GROUP BY v.item_id
"""
