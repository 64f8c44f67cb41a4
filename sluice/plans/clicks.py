"""Clickstream jobs over the event topic: projections, dedupe, windows, sessions and reports.

Every job starts from :func:`event_lines_of`: messages split on newlines, non-blank lines
decoded as click events, undecodable lines dropped, redelivered copies kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.config import SHANGHAI, new_work_dir
from sluice.functions.text import not_blank
from sluice.functions.times import local_text_from_ms
from sluice.operators import records as R
from sluice.operators.windows import (MS_PER_HOUR, MS_PER_MINUTE, floor_to, next_time_per_key,
                                      prefix_max_before, sessions, sliding_count, tumbling_count)
from sluice.plans.landing import clock_column
from sluice.sources.topics import read_table, stream_topic_dump, table_path
from sluice.streaming.repeats import keep_apart, run_clean_feed

LINE_ORDER = ["arrival_time", "topic_partition", "topic_offset", "message_id", "line_no"]


def event_lines_of(spark: SparkSession, base_dir: str, table: str = "event_topic") -> DataFrame:
    return R.event_lines(read_table(spark, base_dir, table))


def timed_lines(events: DataFrame) -> DataFrame:
    """Event lines with a server_time, plus ``event_ts`` (instant, millisecond precision)."""
    return (events.where(F.col("server_time").isNotNull())
            .withColumn("event_ts", F.timestamp_millis("server_time")))


def first_arrivals(events: DataFrame, key: str = "uuid", columns=None) -> DataFrame:
    """The first arriving line per key (exact text); lines with a blank key are dropped.

    A ``min_by`` aggregate: partial results are combined before the shuffle, so a key with many
    copies costs one row per input partition. Only ``columns`` (name -> column; all columns by
    default) travel through the shuffle, since fields inside the aggregated struct cannot be
    pruned later.
    """
    order = F.struct(*[F.col(c) for c in LINE_ORDER])
    if columns is None:
        columns = {c: F.col(c) for c in events.columns if c != key}
    return (
        events.where(not_blank(F.col(key)))
        .groupBy(key).agg(F.min_by(F.struct(*[c.alias(n) for n, c in columns.items()]), order)
                          .alias("_r"))
        .select(key, *[F.col("_r").getField(n).alias(n) for n in columns])
    )


def run_split_payload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-blank line of each event message: message_id, line_no, line."""
    return R.split_payload_lines(read_table(spark, base_dir, "event_topic")).select(
        "message_id", "line_no", "line")


def run_project_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """uuid, server_time, token, visitor_id, platform of every event line."""
    return R.project_event(event_lines_of(spark, base_dir))


def run_flatten_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event line as 39 flat columns."""
    return R.flatten_event(event_lines_of(spark, base_dir))


def run_fill_defaults(spark: SparkSession, base_dir: str, clock: dt.datetime | None = None
                      ) -> DataFrame:
    """Event lines with defaults filled: uuid, server_time, visitor_id, event_name, n_parameters."""
    filled = R.fill_defaults(event_lines_of(spark, base_dir), clock_column(clock))
    return filled.select(
        "uuid", "server_time", F.col("header.visitor_id").alias("visitor_id"),
        F.col("body.event_name").alias("event_name"),
        F.size("body.parameters").cast("int").alias("n_parameters"),
    )


def run_distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank visitor ids per event name (null name is a group).

    One aggregation: Spark first reduces to distinct (event_name, visitor_id) pairs with a
    partial aggregate, so copies and hot visitors shrink before the final count.
    """
    ev = event_lines_of(spark, base_dir)
    visitor = F.when(not_blank(F.col("header.visitor_id")), F.col("header.visitor_id"))
    return ev.groupBy(F.col("body.event_name").alias("event_name")).agg(
        F.count_distinct(visitor).alias("n_visitors"))


def run_approx_distinct_visitors(spark: SparkSession, base_dir: str, lg_k: int = 12
                                 ) -> DataFrame:
    """Estimated distinct visitors per UTC hour, from mergeable HLL sketches per hour."""
    ev = timed_lines(event_lines_of(spark, base_dir))
    visitor = F.when(not_blank(F.col("header.visitor_id")), F.col("header.visitor_id"))
    return (
        ev.groupBy(F.timestamp_millis(floor_to(F.col("server_time"), MS_PER_HOUR))
                   .alias("hour_start"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(visitor, lg_k)).alias("visitors"))
    )


def run_dedupe_stream(spark: SparkSession, base_dir: str, bound_ms: int | None = None
                      ) -> DataFrame:
    """The first arriving event line per uuid. With ``bound_ms``, a copy whose server time is
    further than that above the last line kept stays too, as on a stream that forgets ids."""
    if bound_ms is not None:
        lines = feed_lines(event_lines_of(spark, base_dir))
        time = F.coalesce(F.col("server_time"), F.lit(0))
        return keep_apart(lines, "uuid", time, F.struct(*LINE_ORDER), bound_ms).select(
            "message_id", "uuid", "server_time", "visitor_id")
    first = first_arrivals(event_lines_of(spark, base_dir), columns={
        "message_id": F.col("message_id"), "server_time": F.col("server_time"),
        "visitor_id": F.col("header.visitor_id")})
    return first.select("message_id", "uuid", "server_time", "visitor_id")


def feed_lines(events: DataFrame) -> DataFrame:
    """Event lines that have an id, with the fields the clean feed carries."""
    text = [c for c in events.columns if c == "value"]
    return events.where(not_blank(F.col("uuid"))).select(
        *LINE_ORDER, "uuid", "server_time", F.col("header.visitor_id").alias("visitor_id"),
        F.col("body.event_name").alias("event_name"), *text)


def clean_click_feed(spark: SparkSession, topic_path: str, horizon: dt.timedelta,
                     work_dir: str | None = None, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Publish click events without repeats: a copy is dropped while its id is remembered, which
    is until ``horizon`` has passed since the last event kept. ``value`` is the event's own text."""
    work_dir = work_dir or new_work_dir(spark, "click_feed")

    def decode(batch: DataFrame) -> DataFrame:
        lines = R.split_payload_lines(batch).withColumn("value", F.col("line"))
        return feed_lines(R.decode_events(lines))

    run_clean_feed(stream_topic_dump(spark, topic_path, max_files_per_trigger), decode, "uuid",
                   F.unix_micros("arrival_time"), F.struct(*LINE_ORDER),
                   horizon // dt.timedelta(microseconds=1), work_dir).awaitTermination()
    return spark.read.parquet(f"{work_dir}/feed")


def run_clean_click_feed(spark: SparkSession, base_dir: str,
                         horizon: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """The click stream without events repeated within a day of the last one kept."""
    return clean_click_feed(spark, table_path(base_dir, "event_topic"), horizon).select(
        "message_id", "line_no", "uuid", "server_time", "visitor_id", "event_name")


def sku_clicks(events: DataFrame) -> DataFrame:
    """item.click lines deduplicated by uuid, one row per click and distinct sku value."""
    firsts = first_arrivals(events, columns={
        "server_time": F.col("server_time"), "event_name": F.col("body.event_name"),
        "parameters": F.col("body.parameters")})
    clicks = firsts.where(F.col("event_name") == "item.click")
    return clicks.select("uuid", "server_time",
                         F.explode(R.sku_values(clicks, "sku", "parameters")).alias("sku"))


def run_hourly_top_skus(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most clicked SKUs of every UTC hour, ties broken by sku."""
    clicks = sku_clicks(event_lines_of(spark, base_dir)).where(F.col("server_time").isNotNull())
    counts = (clicks.groupBy(F.timestamp_millis(floor_to(F.col("server_time"), MS_PER_HOUR))
                             .alias("hour_start"), "sku")
              .agg(F.count(F.lit(1)).alias("clicks")))
    w = Window.partitionBy("hour_start").orderBy(F.desc("clicks"), F.asc("sku"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("hour_start", "rank", "sku", "clicks"))


def visitor_lines(events: DataFrame) -> DataFrame:
    """Timed event lines with a non-blank visitor id."""
    return (timed_lines(events).where(not_blank(F.col("header.visitor_id")))
            .withColumn("visitor_id", F.col("header.visitor_id")))


def run_tumbling_count(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Events per visitor in epoch-aligned tumbling windows (10 s by default)."""
    lines = visitor_lines(event_lines_of(spark, base_dir))
    return tumbling_count(lines, ["visitor_id"], "server_time", size_ms)


def run_sliding_count(spark: SparkSession, base_dir: str, size_ms: int = 60_000,
                      slide_ms: int = 5_000) -> DataFrame:
    """Events per event name over 60 s windows sliding every 5 s."""
    lines = timed_lines(event_lines_of(spark, base_dir)).withColumn(
        "event_name", F.col("body.event_name"))
    return sliding_count(lines, ["event_name"], "server_time", size_ms, slide_ms).select(
        "event_name", "window_start", "window_end", "n")


def run_session_aggregate(spark: SparkSession, base_dir: str, gap: str = "30 minutes"
                          ) -> DataFrame:
    """Visitor sessions that close after ``gap`` of inactivity."""
    lines = visitor_lines(event_lines_of(spark, base_dir))
    return sessions(lines, ["visitor_id"], "event_ts", gap)


def run_keyed_timeout(spark: SparkSession, base_dir: str, timeout_ms: int = 30 * MS_PER_MINUTE
                      ) -> DataFrame:
    """Each time a visitor went quiet for longer than the timeout: last_seen and resumed."""
    lines = visitor_lines(event_lines_of(spark, base_dir))
    nxt = next_time_per_key(lines, ["visitor_id"], "server_time")
    gaps = nxt.where(F.col("next_t").isNull()
                     | ((F.col("next_t") - F.col("server_time")) > F.lit(timeout_ms)))
    return gaps.select("visitor_id", F.timestamp_millis("server_time").alias("last_seen"),
                       F.timestamp_millis("next_t").alias("resumed"))


def run_assign_event_time(spark: SparkSession, base_dir: str, offset_ms: int = 0,
                          delay: str = "0 seconds") -> DataFrame:
    """uuid and event_time = server_time + offset, watermarked ``delay`` behind."""
    lines = event_lines_of(spark, base_dir).where(F.col("server_time").isNotNull())
    return (lines.select("uuid", F.timestamp_millis(F.col("server_time") + F.lit(offset_ms))
                         .alias("event_time"))
            .withWatermark("event_time", delay))


def lateness(events: DataFrame, grace_ms: int) -> DataFrame:
    """Timed event lines with ``is_late``: event time below the greatest event time among
    lines that arrived earlier, minus ``grace_ms``."""
    lines = events.where(F.col("server_time").isNotNull())
    scanned = prefix_max_before(lines, "server_time", LINE_ORDER)
    late = F.coalesce(F.col("server_time") < F.col("max_before") - F.lit(grace_ms), F.lit(False))
    return scanned.withColumn("is_late", late)


def run_allow_lateness(spark: SparkSession, base_dir: str, grace_ms: int = 0) -> DataFrame:
    """Events per hourly window, late lines (beyond the grace period) discarded."""
    accepted = lateness(event_lines_of(spark, base_dir), grace_ms).where(~F.col("is_late"))
    return (accepted.groupBy(F.timestamp_millis(floor_to(F.col("server_time"), MS_PER_HOUR))
                             .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def visitor_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's Shanghai days in click events and in tracking logs (``src``), once each."""
    clicks = event_lines_of(spark, base_dir).select(
        F.col("header.visitor_id").alias("visitor_id"), "server_time",
        F.lit("clicks").alias("src"))
    logs = R.decode_tracking_logs(read_table(spark, base_dir, "tracking_topic")).select(
        F.col("log.properties.header.visitor_id").alias("visitor_id"),
        F.col("log.server_time").try_cast("bigint").alias("server_time"),
        F.lit("logs").alias("src"))
    return (clicks.unionByName(logs)
            .where(not_blank(F.col("visitor_id")) & F.col("server_time").isNotNull())
            .select(local_text_from_ms(F.col("server_time"), SHANGHAI, "yyyy-MM-dd").alias("day"),
                    "visitor_id", "src")
            .distinct())


def run_visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the visitors first seen on a day, how many came back on each later one.

    A visitor's days are gathered in one set, no larger than the calendar, so first and later
    sightings need no join."""
    days = (visitor_days(spark, base_dir).groupBy("visitor_id")
            .agg(F.collect_set(F.to_date("day")).alias("days")))
    seen = (days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
            .groupBy("first", F.date_diff("day", "first").alias("days_after"))
            .agg(F.count("*").alias("visitors")))
    at_first = F.first("visitors").over(Window.partitionBy("first").orderBy("days_after"))
    return seen.select(F.date_format("first", "yyyy-MM-dd").alias("first_day"), "days_after",
                       "visitors", (F.col("visitors") / at_first).alias("share"))


def run_daily_active_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors per Shanghai day over click events and tracking logs together."""
    seen = visitor_days(spark, base_dir)
    return seen.groupBy("day").agg(
        F.count_distinct("visitor_id").alias("visitors"),
        F.count(F.when(F.col("src") == "clicks", 1)).alias("from_clicks"),
        F.count(F.when(F.col("src") == "logs", 1)).alias("from_logs"),
    )


def run_tag_events(spark: SparkSession, base_dir: str, topic: str = "app_click_log_test"
                   ) -> DataFrame:
    """Events with a visitor id, uuid suffixed with ``:test``, published as JSON to a topic."""
    from sluice.config import new_work_dir
    from sluice.sinks.topics import TopicSink, json_messages

    tagged = R.tag_events(event_lines_of(spark, base_dir))
    published = tagged.select("uuid", "server_time", "source", "header", "body")
    sink = TopicSink(new_work_dir(spark, "tag_events"))
    sink.write(json_messages(published), topic=topic)
    return tagged.select("uuid", "server_time", F.col("header.visitor_id").alias("visitor_id"),
                         F.col("body.event_name").alias("event_name"))


def archive_rows(events: DataFrame, clock) -> DataFrame:
    """The five archived columns plus zero-padded Shanghai year/month/day/hour of arrival."""
    filled = R.fill_defaults(events, clock)
    local = F.split(local_text_from_ms(F.unix_millis("arrival_time"), SHANGHAI,
                                       "yyyy-MM-dd-HH"), "-")
    return filled.select(
        "uuid", "server_time", F.col("header.token").alias("token"),
        F.col("header.visitor_id").alias("visitor_id"),
        F.col("header.platform").alias("platform"),
        *[local[i].alias(n) for i, n in enumerate(["year", "month", "day", "hour"])])


ARCHIVE_DDL = ("uuid string, server_time bigint, token string, visitor_id string, "
               "platform string, year string, month string, day string, hour string")


def archive_stream(stream: DataFrame, rows_of, path: str, checkpoint: str,
                   max_records_per_file: int = 1_000_000, available_now: bool = True,
                   rebalance: bool = True):
    """Write archive rows as Parquet under year=/month=/day=/hour= folders. The file sink
    commits each batch's files once through its log, so a restart never duplicates files.

    With ``rebalance`` each micro-batch is rebalanced on the folder columns: adaptive execution
    (which applies to stateless micro-batches) coalesces small folders and splits a hot hour
    into advisory-sized partitions, so files are neither tiny nor oversized; without it every
    task writes a file into every folder it holds rows for, with no shuffle.
    """
    out = rows_of(stream)
    if rebalance:
        out = out.hint("rebalance", "year", "month", "day", "hour")
    writer = (out.writeStream.format("parquet").partitionBy("year", "month", "day", "hour")
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records_per_file))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def run_archive_clickstream(spark: SparkSession, base_dir: str,
                            clock: dt.datetime | None = None) -> DataFrame:
    """Click events archived as five-column Parquet in hourly arrival folders, read back."""
    from sluice.config import new_work_dir
    from sluice.sources.topics import stream_topic_dump, table_path

    work = new_work_dir(spark, "archive_clickstream")
    c = clock_column(clock)
    stream = stream_topic_dump(spark, table_path(base_dir, "event_topic"))
    q = archive_stream(stream, lambda s: archive_rows(R.event_lines(s), c), f"{work}/data",
                       f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(ARCHIVE_DDL).parquet(f"{work}/data")


def run_publish_visitor_counts(spark: SparkSession, base_dir: str, size_ms: int = 10_000
                               ) -> DataFrame:
    """Events per visitor per 10 s window, each count put into the visitor's cell (three
    versions kept); returns the cell store's content."""
    from sluice.config import new_work_dir
    from sluice.sinks.cells import CellStore

    counts = tumbling_count(visitor_lines(event_lines_of(spark, base_dir)), ["visitor_id"],
                            "server_time", size_ms)
    cells = counts.select(F.col("visitor_id").alias("row_key"), F.lit("visitor").alias("family"),
                          F.lit("visitor_count").alias("qualifier"),
                          F.unix_millis("window_end").alias("version"),
                          F.col("n").cast("string").alias("value"))
    store = CellStore(spark, new_work_dir(spark, "visitor_cells"), max_versions=3)
    store.put(cells)
    return store.read()


def run_split_late_rows(spark: SparkSession, base_dir: str, grace_ms: int = 10 * MS_PER_MINUTE
                        ) -> DataFrame:
    """Every event line flagged late or on time; late lines go to a side output folder."""
    from sluice.config import new_work_dir

    flagged = lateness(event_lines_of(spark, base_dir), grace_ms).select(
        "message_id", "line_no", "uuid", "is_late")
    work = new_work_dir(spark, "split_late_rows")
    flagged.write.mode("overwrite").partitionBy("is_late").parquet(work)
    main = spark.read.parquet(f"{work}/is_late=false").withColumn("is_late", F.lit(False))
    late = spark.read.schema("message_id bigint, line_no int, uuid string").parquet(
        f"{work}/is_late=true") if _has_dir(spark, f"{work}/is_late=true") else None
    return main if late is None else main.unionByName(late.withColumn("is_late", F.lit(True)))


def _has_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_sku_click_to_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and ordered quantity per sku and UTC day, full outer joined."""
    clicks = (sku_clicks(event_lines_of(spark, base_dir)).where(F.col("server_time").isNotNull())
              .groupBy(local_text_from_ms(F.col("server_time"), "UTC", "yyyy-MM-dd").alias("day"),
                       "sku").agg(F.count(F.lit(1)).alias("clicks")))
    qty = (read_table(spark, base_dir, "purchase_order_lines").distinct()
           .groupBy(local_text_from_ms(F.col("serverTime"), "UTC", "yyyy-MM-dd").alias("day"),
                    "sku").agg(F.sum("quantity").alias("quantity")))
    return clicks.join(qty, ["day", "sku"], "full").select(
        "day", "sku", F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))


def run_query_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-visitor event counts kept as keyed state by a running stream, read from outside
    through the state store reader."""
    from sluice.config import new_work_dir
    from sluice.sources.topics import stream_topic_dump, table_path

    work = new_work_dir(spark, "query_state")
    stream = stream_topic_dump(spark, table_path(base_dir, "event_topic"))
    counts = (R.event_lines(stream).where(not_blank(F.col("header.visitor_id")))
              .withColumn("visitor_id", F.col("header.visitor_id"))
              .groupBy("visitor_id").count())
    q = (counts.writeStream.outputMode("update").format("noop")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    state = spark.read.format("statestore").load(f"{work}/checkpoint")
    return state.select(F.col("key.visitor_id").alias("visitor_id"),
                        F.col("value.count").alias("events"))


def run_normalize_tracking_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracking logs with identity aliases and `$` fields resolved, one flat row per log."""
    logs = R.decode_tracking_logs(read_table(spark, base_dir, "tracking_topic"))
    return R.normalize_tracking_log(logs).drop(
        "message_id", "topic", "topic_partition", "topic_offset", "arrival_time")


def run_archive_tracking_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized tracking logs archived as Parquet in hourly arrival folders, read back."""
    from sluice.config import new_work_dir
    from sluice.sources.topics import stream_topic_dump, table_path

    def rows_of(stream):
        norm = R.normalize_tracking_log(R.decode_tracking_logs(stream))
        local = local_text_from_ms(F.unix_millis("arrival_time"), SHANGHAI, "yyyy-MM-dd-HH")
        return norm.select("uuid", "server_time", "token", "user_name", "platform",
                           "visitor_id", "app_version",
                           *[F.split(local, "-")[i].alias(n) for i, n in
                             enumerate(["year", "month", "day", "hour"])])

    work = new_work_dir(spark, "archive_tracking_logs")
    stream = stream_topic_dump(spark, table_path(base_dir, "tracking_topic"))
    q = archive_stream(stream, rows_of, f"{work}/data", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(
        "uuid string, server_time bigint, token string, user_name string, platform string, "
        "visitor_id string, app_version string, year string, month string, day string, "
        "hour string").parquet(f"{work}/data")


FUNNEL_STEPS = ("page.view", "item.click", "cart.add", "order.submit")


def run_daily_click_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Shanghai day of server_time: distinct non-blank visitors with each funnel event
    (page view, item click, cart add, order submit) and the share of viewers who ordered.

    Visitor-day-event triples are reduced first (a partial aggregate), so a visitor with a
    third of the events costs a handful of rows before the counts.
    """
    lines = visitor_lines(event_lines_of(spark, base_dir)).where(
        F.col("body.event_name").isin(list(FUNNEL_STEPS)))
    seen = lines.select(
        local_text_from_ms(F.col("server_time"), SHANGHAI, "yyyy-MM-dd").alias("day"),
        "visitor_id", F.col("body.event_name").alias("step")).distinct()
    steps = dict(zip(FUNNEL_STEPS, ("viewed", "clicked", "carted", "ordered")))
    visitors = seen.groupBy("day", "visitor_id").agg(*[
        F.max((F.col("step") == s).cast("int")).alias(n) for s, n in steps.items()])
    counts = visitors.groupBy("day").agg(
        *[F.sum(n).alias(n) for n in steps.values()],
        F.sum(F.col("viewed") * F.col("ordered")).alias("both"))
    return counts.select("day", *steps.values(), F.when(
        F.col("viewed") > 0, F.col("both") / F.col("viewed")).alias("view_to_order"))
