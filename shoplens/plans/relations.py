"""What belongs together: accounts that share addresses, and items that share buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.components import components
from shoplens.plans.ingest import BEHAVIOR_EVENTS_SQL, LOGIN_EVENTS_SQL
from shoplens.session import stored
from shoplens.sources.lines import behavior_events, login_events
from shoplens.sources.tables import read_lines

SUGGESTIONS = 10


def account_groups(logins: DataFrame) -> DataFrame:
    """Groups of users tied together by addresses, from ``logins (user_id, ip)``.

    Every user of an address is linked to its smallest one, so an address with many users gives as many links,
    not one for every two of them.
    """
    used = stored(logins.select("user_id", "ip").distinct(), "account-addresses")
    firsts = stored(used.groupBy("ip").agg(F.min("user_id").alias("first")), "address-owners")
    links = used.join(firsts, "ip").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    groups = components(links, "accounts").select(F.col("id").alias("user_id"), F.col("component").alias("group_id"))
    accounts = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    # All users of an address are in one group, so counting addresses by their first user counts each once.
    ips = (firsts.groupBy(F.col("first").alias("user_id")).agg(F.count(F.lit(1)).alias("n")).join(groups, "user_id")
           .groupBy("group_id").agg(F.sum("n").alias("ips")))
    return groups.join(accounts.join(ips, "group_id"), "group_id").select("user_id", "group_id", "accounts", "ips")


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts with logins from shared addresses, to find people who run many accounts."""
    logins = login_events(read_lines(spark, root, "login_log"))
    return account_groups(logins.where((F.col("event_type") == "success") & (F.col("ip") != "")))


def bought_together(purchases: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """For each item, the ``most`` others with the most common buyers, from ``purchases (user_id, item_id)``.

    Two items of a user are paired once, the smaller id first; only the counted pairs are turned
    round.  Users of one item pair nothing and leave before the join.
    """
    bought = stored(purchases.select("user_id", "item_id").distinct(), "buyers")
    several = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("items")).where("items > 1").select("user_id")
    baskets = bought.join(several, "user_id")
    other = baskets.select("user_id", F.col("item_id").alias("other_item_id"))
    pairs = baskets.join(other, "user_id").where("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(
        F.count(F.lit(1)).alias("common_buyers"))
    both = pairs.select("common_buyers", F.explode(F.array(
        F.struct("item_id", "other_item_id"),
        F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))).alias("p"))
    order = Window.partitionBy("item_id").orderBy(F.desc("common_buyers"), "other_item_id")
    best = both.select("p.*", "common_buyers").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    return best.join(buyers, "item_id").select("item_id", "rank", "other_item_id", "common_buyers", "buyers")


def items_also_bought(spark: SparkSession, root: str) -> DataFrame:
    """For each item, the 10 others bought by most of its buyers, for "customers also bought" suggestions."""
    return bought_together(behavior_events(read_lines(spark, root, "behavior_log")).where(F.col("behavior") == "buy"))


# Result SQL (DuckDB): groups by following shared addresses from every user; item pairs by a plain self-join.
LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE l AS MATERIALIZED (SELECT DISTINCT user_id, ip FROM ({LOGIN_EVENTS_SQL}) WHERE event_type = 'success' AND ip <> ''),
e AS MATERIALIZED (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM l a JOIN l b USING (ip)),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
g AS (SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM r GROUP BY a)
SELECT g.*, i.ips FROM g JOIN (SELECT group_id, count(DISTINCT ip) AS ips FROM g JOIN l USING (user_id) GROUP BY group_id) i
USING (group_id)
"""

ITEMS_ALSO_BOUGHT_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, item_id FROM ({BEHAVIOR_EVENTS_SQL}) WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS common_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY common_buyers DESC, other_item_id) AS rank FROM p)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, common_buyers,
       (SELECT count(*) FROM b WHERE b.item_id = k.item_id) AS buyers
FROM k WHERE rank <= {SUGGESTIONS}
"""
