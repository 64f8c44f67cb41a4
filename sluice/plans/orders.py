"""Purchase-order jobs over ``purchase_orders`` and ``purchase_order_lines``: encoders and
sinks, event-time windows, count windows and window joins of orders with their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.config import new_work_dir
from sluice.functions.json import to_compact_json
from sluice.operators.windows import (MS_PER_HOUR, MS_PER_MINUTE, floor_to, position_in_key,
                                      running_total, sessions)
from sluice.sinks.cells import CellStore, put_async, to_cells
from sluice.sinks.documents import bulk_index, documents
from sluice.sinks.topics import TopicSink, json_messages
from sluice.sources.topics import read_table, stream_parquet, table_path

# Layouts of the order-line and order tables, used when reading written copies back.
LINE_DDL = ("id string, serverTime bigint, orderId string, sku string, quantity int, "
            "purchasePrice double, retailPrice double, isGift boolean")
ORDER_DDL = ("orderId string, serverTime bigint, userId string, orderStatus string, "
             "payStatus string, shipStatus string, payType string")
# Order columns stored as cells (qualifier = column name).
CELL_COLUMNS = ["serverTime", "userId", "orderStatus", "payStatus", "shipStatus", "payType"]


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_orders")


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_order_lines")


def run_encode_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line as compact JSON of its non-null columns."""
    df = lines(spark, base_dir)
    return df.select("id", to_compact_json(*df.columns).alias("json"))


def run_write_topic(spark: SparkSession, base_dir: str, topic: str = "purchase_order"
                    ) -> DataFrame:
    """Orders published to a topic as JSON (key = value), then read back."""
    sink = TopicSink(new_work_dir(spark, "write_topic"))
    sink.write(json_messages(orders(spark, base_dir)), topic=topic)
    return sink.read().select("topic", "key", "value")


def run_write_batch_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines written as Snappy Parquet (overwrite) and read back with their schema."""
    path = new_work_dir(spark, "write_batch_parquet")
    (lines(spark, base_dir).write.mode("overwrite").option("compression", "snappy")
     .parquet(path))
    return spark.read.schema(LINE_DDL).parquet(path)


def run_write_formatted_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines written as ``orderId = sku`` text lines (overwrite), then read back."""
    path = new_work_dir(spark, "write_formatted_text")
    text = F.concat(F.coalesce("orderId", F.lit("null")), F.lit(" = "),
                    F.coalesce("sku", F.lit("null")))
    lines(spark, base_dir).select(text.alias("line")).write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def run_insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders read as a stream, exposed as a temporary view per micro-batch, and appended into
    an existing table with a column selection."""
    work = new_work_dir(spark, "insert_select")
    table = f"`orders_{work.rsplit('-', 1)[-1]}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (order_id string, user_id string, "
              f"order_status string, server_time bigint) USING parquet LOCATION '{work}/table'")
    stream = stream_parquet(spark, ORDER_DDL, table_path(base_dir, "purchase_orders"))

    def insert(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView("orders_batch")
        batch.sparkSession.sql(f"INSERT INTO {table} SELECT orderId, userId, orderStatus, "
                               "serverTime FROM orders_batch")

    q = (stream.writeStream.foreachBatch(insert).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(table)


def order_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return to_cells(orders(spark, base_dir), "orderId", "o", CELL_COLUMNS, "serverTime")


def run_write_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders stored as versioned cells (version = serverTime), three versions per cell."""
    store = CellStore(spark, new_work_dir(spark, "cells"))
    store.put(order_cells(spark, base_dir))
    return store.read()


def run_lookup_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest cell versions of the orders that order lines reference."""
    store = CellStore(spark, new_work_dir(spark, "cells"))
    store.put(order_cells(spark, base_dir))
    keys = lines(spark, base_dir).where(F.col("orderId").isNotNull()).select(
        F.col("orderId").alias("row_key"))
    return store.latest(keys).select("row_key", "qualifier", "version", "value")


def run_write_cells_async(spark: SparkSession, base_dir: str, max_in_flight: int = 8
                          ) -> DataFrame:
    """Order cells sent with bounded concurrency; one delivery status per cell."""
    return put_async(order_cells(spark, base_dir), lambda cell: None, max_in_flight)


def run_index_documents(spark: SparkSession, base_dir: str, index: str = "purchase_orders"
                        ) -> DataFrame:
    """Orders indexed as JSON documents by orderId, sent in bulks; returns the index content."""
    docs = documents(orders(spark, base_dir), index, "orderId", ["serverTime"])
    path = new_work_dir(spark, "index_documents")
    docs.write.mode("overwrite").parquet(f"{path}/docs")
    stored = spark.read.parquet(f"{path}/docs")
    status = bulk_index(stored, lambda index, actions: None)
    status.write.mode("overwrite").parquet(f"{path}/status")
    failed = spark.read.parquet(f"{path}/status").where("status <> 'ok'")
    return stored.join(failed.select("doc_id"), "doc_id", "left_anti").select(
        "index_name", "doc_id", "source")


def run_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line with its order's running quantity, in (serverTime, id) order."""
    df = lines(spark, base_dir)
    out = running_total(df, ["orderId"], ["serverTime", "id"],
                        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint"),
                        "running_quantity")
    return out.select("id", "orderId", "serverTime", "quantity", "running_quantity")


def count_window(df: DataFrame, key: str, order: list, n: int, mode: str = "purge",
                 time_ms: str | None = None, bucket_ms: int | None = None) -> DataFrame:
    """A result every ``n`` rows per key in ``order``: each full group (purge) or the total
    so far after each group (fire). Identical rows are interchangeable, so they are collapsed
    into runs with a multiplicity first; each run then feeds the groups its positions cover.
    """
    runs = df.groupBy(key, *order).agg(F.count(F.lit(1)).alias("_c"))
    ends = position_in_key(runs, [key], order, time_ms, bucket_ms, out="_end", weight="_c")
    ends = ends.withColumn("_start", F.col("_end") - F.col("_c") + 1)
    first = F.floor((F.col("_start") - 1) / n).cast("bigint")
    last = F.floor((F.col("_end") - 1) / n).cast("bigint")
    cover = ends.withColumn("group_no", F.explode(F.sequence(first, last)))
    lo = F.greatest(F.col("_start"), F.col("group_no") * n + 1)
    hi = F.least(F.col("_end"), (F.col("group_no") + 1) * n)
    overlap = (hi - lo + 1).cast("bigint")
    q = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    groups = (cover.groupBy(key, "group_no")
              .agg(F.sum(overlap).alias("n"), F.sum(q * overlap).alias("sum_quantity"))
              .where(F.col("n") == n))
    if mode == "purge":
        return groups.select(key, "group_no", "n", "sum_quantity")
    # A hot key has many groups: its running total is summed over balanced ranges.
    totals = running_total(groups, [key], ["group_no"], F.col("sum_quantity"), "_total")
    return totals.select(key, "group_no", ((F.col("group_no") + 1) * n).alias("n"),
                         F.col("_total").cast("bigint").alias("sum_quantity"))


def run_count_window(spark: SparkSession, base_dir: str, n: int = 5, mode: str = "purge"
                     ) -> DataFrame:
    """A result every ``n`` lines per sku: each full group (purge) or the total so far (fire)."""
    order = ["serverTime", "id", "orderId", "quantity", "purchasePrice", "retailPrice", "isGift"]
    return count_window(lines(spark, base_dir), "sku", order, n, mode)


def run_window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hourly window: lines, quantity and retail revenue of non-gift lines."""
    df = lines(spark, base_dir)
    start = floor_to(F.col("serverTime"), MS_PER_HOUR)
    revenue = F.when(~F.col("isGift") & F.col("quantity").isNotNull(),
                     F.col("quantity") * F.col("retailPrice"))
    return df.groupBy(start.alias("_s")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(revenue).alias("revenue"),
    ).select(F.timestamp_millis("_s").alias("window_start"),
             F.timestamp_millis(F.col("_s") + F.lit(MS_PER_HOUR)).alias("window_end"),
             "n_lines", "quantity", "revenue")


def run_early_window_results(spark: SparkSession, base_dir: str, step_ms: int = 10 * MS_PER_MINUTE
                             ) -> DataFrame:
    """Running quantity at each 10-minute step of every hourly window with lines."""
    df = lines(spark, base_dir)
    steps = MS_PER_HOUR // step_ms
    per_step = df.groupBy(floor_to(F.col("serverTime"), MS_PER_HOUR).alias("_w"),
                          F.floor((F.col("serverTime") % MS_PER_HOUR) / step_ms).cast("int")
                          .alias("_k")).agg(F.sum("quantity").alias("_q"))
    windows = per_step.select("_w").distinct()
    grid = windows.select("_w", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_k"))
    w = Window.partitionBy("_w").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(per_step, ["_w", "_k"], "left")
            .select(F.timestamp_millis("_w").alias("window_start"),
                    F.timestamp_millis(F.col("_w") + (F.col("_k") + 1) * F.lit(step_ms))
                    .alias("step_end"),
                    F.coalesce(F.sum("_q").over(w), F.lit(0)).cast("bigint")
                    .alias("quantity_so_far")))


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders(spark, base_dir).distinct()


def distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines(spark, base_dir).distinct()


def tumbling_pairs(o: DataFrame, li: DataFrame, size_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Orders and lines of the same orderId in the same tumbling window."""
    ow = o.select("orderId", "userId", "payStatus",
                  floor_to(F.col("serverTime"), size_ms).alias("_w"))
    lw = li.select("orderId", F.col("id").alias("line_id"), "sku", "quantity", "retailPrice",
                   "isGift", floor_to(F.col("serverTime"), size_ms).alias("_w"))
    return ow.join(lw, ["orderId", "_w"]).withColumn("window_start", F.timestamp_millis("_w"))


def run_tumbling_window_join(spark: SparkSession, base_dir: str, size_ms: int = MS_PER_MINUTE
                             ) -> DataFrame:
    """Order-line pairs in the same one-minute window."""
    pairs = tumbling_pairs(distinct_orders(spark, base_dir), distinct_lines(spark, base_dir),
                           size_ms)
    return pairs.select("window_start", "orderId", "userId", "line_id", "sku", "quantity")


def run_sliding_window_join(spark: SparkSession, base_dir: str, size_ms: int = 2 * MS_PER_MINUTE,
                            slide_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Order-line pairs once per shared 2-minute window sliding every minute."""
    per = size_ms // slide_ms

    def windows(df):
        last = floor_to(F.col("serverTime"), slide_ms)
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(per - 1)),
                                     lambda k: last - k * F.lit(slide_ms)))

    o = distinct_orders(spark, base_dir)
    li = distinct_lines(spark, base_dir)
    ow = o.select("orderId", windows(o).alias("_w"))
    lw = li.select("orderId", F.col("id").alias("line_id"), "quantity", windows(li).alias("_w"))
    return ow.join(lw, ["orderId", "_w"]).select(
        F.timestamp_millis("_w").alias("window_start"), "orderId", "line_id", "quantity")


def run_session_window_join(spark: SparkSession, base_dir: str, gap: str = "5 minutes"
                            ) -> DataFrame:
    """Order-line pairs of the same orderId in one session over both inputs' times.

    Sessions are formed over the union of both inputs' times. Each order and line then finds
    its session by an equi-join on orderId with a time-range condition.
    """
    o = distinct_orders(spark, base_dir).where(F.col("orderId").isNotNull())
    li = distinct_lines(spark, base_dir).where(F.col("orderId").isNotNull())
    times = (o.select("orderId", "serverTime").unionByName(li.select("orderId", "serverTime"))
             .withColumn("_ts", F.timestamp_millis("serverTime")))
    formed = sessions(times, ["orderId"], "_ts", gap).select(
        F.col("orderId").alias("_o"), F.unix_millis("session_start").alias("_start"),
        F.unix_millis("session_end").alias("_end"))

    def in_session(df, cols):
        within = (df["orderId"] == F.col("_o")) & df["serverTime"].between(F.col("_start"),
                                                                          F.col("_end"))
        return df.join(formed, within).select(*cols, "_start")

    os_ = in_session(o, ["orderId"])
    ls_ = in_session(li, [F.col("orderId"), F.col("id").alias("line_id"), F.col("quantity")])
    return os_.join(ls_, ["orderId", "_start"]).select(
        F.timestamp_millis("_start").alias("session_start"), "orderId", "line_id", "quantity")


def run_order_revenue_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per one-minute window: paid orders, their lines and non-gift retail revenue."""
    pairs = tumbling_pairs(distinct_orders(spark, base_dir), distinct_lines(spark, base_dir))
    paid = pairs.where(F.col("payStatus") == "paid")
    revenue = F.when(~F.col("isGift") & F.col("quantity").isNotNull(),
                     F.col("quantity") * F.col("retailPrice"))
    return paid.groupBy("window_start").agg(
        F.count_distinct("orderId").alias("n_orders"), F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
