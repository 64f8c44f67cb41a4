"""Tables built on landed trades and order items: every version of a trade, and item facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.config import new_work_dir
from sluice.functions.text import not_blank
from sluice.operators.windows import position_in_key, range_buckets
from sluice.plans.landing import (ORDER_ITEM_SPEC, TRADE_SPEC, decode_order_items, decode_trades,
                                  landed_view)
from sluice.schemas import ARRIVAL_ORDER
from sluice.sources.topics import read_table
from sluice.streaming.landing import STATUS

COMPARED = ["order_status", "payment", "is_refund", "refund_fee", "created", "modified"]


def change_history(rows: DataFrame, key: str, order: list[str], compared: list[str], time: str
                   ) -> DataFrame:
    """Versions of each ``key``: a row opens one if a ``compared`` column differs from the row
    before it in ``order`` (null equals null), or if it is the first.

    Rows are cut into balanced ranges of (key, order), so a key with very many rows is compared by
    many tasks; the first row of a range is compared with the last one of the range before.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = F.struct(*compared)
    ranged = range_buckets(rows.select(key, *order, *compared), [key, *order], parts, "range")
    inside = Window.partitionBy(key, "range").orderBy(*order)
    ends = (ranged.groupBy(key, "range")
            .agg(F.max_by(state, F.struct(*order)).alias("end"))
            .withColumn("before", F.lag("end").over(Window.partitionBy(key).orderBy("range")))
            .select(F.col(key).alias("end_key"), F.col("range").alias("end_range"), "before"))
    before = F.coalesce(F.lag(state).over(inside), F.col("before"))
    opened = (ranged.join(ends, (F.col(key) == F.col("end_key"))
                          & (F.col("range") == F.col("end_range")))
              .select(key, *order, *compared, before.alias("previous"))
              .where(~state.eqNullSafe(F.col("previous"))).drop("previous"))
    folder = new_work_dir(spark, "versions")
    position_in_key(opened, [key], order, out="version").write.parquet(folder)
    versions = spark.read.parquet(folder)
    following = versions.select(F.col(key).alias("next_key"), (F.col("version") - 1).alias("ended"),
                                F.col(time).alias("valid_to"))
    return (versions.join(following, (F.col(key) == F.col("next_key"))
                          & (F.col("version") == F.col("ended")), "left")
            .select(key, F.col("version").cast("int").alias("version"),
                    F.col(time).alias("valid_from"), "valid_to", *compared))


def run_trade_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every trade with the time span in which it was current."""
    topic = read_table(spark, base_dir, "trade_topic")
    landed = decode_trades(topic).where((F.col(STATUS) == "ok") & F.col("uni_order_id").isNotNull())
    history = new_work_dir(spark, "trade_history")
    change_history(landed, "uni_order_id", ARRIVAL_ORDER, COMPARED, "arrival_time").write.parquet(
        history)
    return spark.read.parquet(history)


def current_trades(trades: DataFrame, columns: list) -> DataFrame:
    """``uni_order_id`` and ``trade``, a struct of ``columns`` of the order's current trade.

    Of several trades of an order the last modified counts, then the last month and key.
    """
    return trades.where("uni_order_id IS NOT NULL").groupBy("uni_order_id").agg(F.max_by(
        F.struct(*columns), F.struct("modified", "part", "de_duplication_key")).alias("trade"))


def item_facts(items: DataFrame, trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, trades without items): each landed item with its order's current trade.

    Items without an order id match nothing and stay out of the join, so they don't gather in one
    task.
    """
    current = current_trades(trades, [F.col("de_duplication_key").alias("trade_key"), "uni_id",
                                      "order_status", F.col("payment").alias("trade_payment")])
    items = items.select("part", "de_duplication_key", "uni_order_item_id", "uni_order_id",
                         "uni_shop_id", "product_id", "product_num", "payment")
    matched = items.where("uni_order_id IS NOT NULL").join(current, "uni_order_id", "left")
    lone = items.where("uni_order_id IS NULL").withColumn(
        "trade", F.lit(None).cast(current.schema["trade"].dataType))
    facts = matched.unionByName(lone).select(*items.columns, "trade.*")
    return facts, trades.join(items.select("uni_order_id"), "uni_order_id", "left_anti")


def _landed_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_view(read_table(spark, base_dir, "trade_topic"), TRADE_SPEC, decode_trades)


def _landed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_view(read_table(spark, base_dir, "order_item_topic"), ORDER_ITEM_SPEC,
                       decode_order_items)


def run_order_item_facts(spark: SparkSession, base_dir: str, work_dir: str | None = None
                         ) -> DataFrame:
    """The fact table of landed order items; trades without items are written beside it."""
    work_dir = work_dir or new_work_dir(spark, "item_facts")
    facts, unmatched = item_facts(_landed_items(spark, base_dir), _landed_trades(spark, base_dir))
    facts.hint("rebalance", "part").write.partitionBy("part").parquet(f"{work_dir}/facts")
    unmatched.write.parquet(f"{work_dir}/trades_without_items")
    return spark.read.schema(facts.schema).parquet(f"{work_dir}/facts").select(*facts.columns)


def incomplete_orders(trades: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with fewer different items than their current trade says (``orders_num``).

    Repeated messages and items landed in two months count once; an order whose trade does not
    say how many items it has is left out.
    """
    current = (current_trades(trades, ["uni_shop_id", "created",
                                       F.col("orders_num").cast("long").alias("expected")])
               .select("uni_order_id", "trade.*").where("expected IS NOT NULL"))
    found = (items.where("uni_order_id IS NOT NULL AND uni_order_item_id IS NOT NULL")
             .select("uni_order_id", "uni_order_item_id").distinct()
             .groupBy("uni_order_id").agg(F.count(F.lit(1)).alias("found")))
    return (current.join(found, "uni_order_id", "left").fillna(0, ["found"])
            .where("found < expected"))


def run_incomplete_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose items have not all landed, so that they can be requested again."""
    return incomplete_orders(_landed_trades(spark, base_dir), _landed_items(spark, base_dir))


def fifths(rows: DataFrame, value: str, total: int, out: str) -> DataFrame:
    """``rows`` with ``out``: 1 to 5 by the share of all ``total`` rows with a smaller ``value``.

    Equal values score equally, and null is the smallest. Only the distinct values are put in order, by ranges, so no task
    sorts all rows.
    """
    counts = rows.groupBy(F.col(value).alias("scored")).agg(F.count(F.lit(1)).alias("held"))
    placed = position_in_key(counts, [], ["scored"], out="up_to", weight="held")
    below = (F.col("up_to") - F.col("held")) * 5 / F.lit(max(total, 1))
    scores = placed.select("scored", (1 + F.floor(below)).cast("int").alias(out))
    return rows.join(scores, F.col(value).eqNullSafe(F.col("scored"))).drop("scored")


def buyer_value_scores(trades: DataFrame) -> DataFrame:
    """Per buyer: last order, number of orders, amount paid, and a score from 1 to 5 for each."""
    def cents(column: str):
        return F.coalesce(F.round(F.col(f"trade.{column}") * 100).cast("long"), F.lit(0))

    spark = trades.sparkSession
    folder = new_work_dir(spark, "buyers")
    (current_trades(trades, ["uni_id", "created", "payment", "refund_fee"])
     .where(not_blank(F.col("trade.uni_id")))
     .groupBy(F.col("trade.uni_id").alias("uni_id"))
     .agg(F.max("trade.created").alias("last_order"), F.count(F.lit(1)).alias("orders"),
          F.sum(cents("payment") - cents("refund_fee")).alias("cents")).write.parquet(folder))
    buyers = spark.read.parquet(folder)
    total = buyers.count()
    for value, score in (("last_order", "recency"), ("orders", "frequency"), ("cents", "monetary")):
        buyers = fifths(buyers, value, total, score)
    return buyers.select("uni_id", "last_order", "orders", (F.col("cents") / 100).alias("paid"),
                         "recency", "frequency", "monetary")


def run_buyer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they ordered."""
    return buyer_value_scores(_landed_trades(spark, base_dir))
