"""Landing jobs: JSON topics of trades, order items, SMS sends and receipts into keyed tables.

Each job is a Structured Streaming query: topic -> drop blank values -> decode -> reject or
quarantine -> derive key and partition -> per-micro-batch upsert (last arrival per key).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice import schemas as S
from sluice.config import SHANGHAI, new_work_dir
from sluice.functions.json import is_parsed_object, parse_object, typed, with_parsed
from sluice.functions.text import not_blank
from sluice.functions.times import (digits_only, epoch_ms_in_range, lenient_epoch_text,
                                    local_ntz_from_ms, local_ntz_from_ts, local_text_from_ts,
                                    parse_local_text)
from sluice.operators.records import promote_json_fields
from sluice.operators.upsert import latest_per_key
from sluice.sinks.tables import ARRIVAL_COLUMN, LandingTable, TableSpec, arrival_struct
from sluice.sources.topics import stream_topic_dump, table_path
from sluice.streaming.landing import STATUS, run_landing_stream

TRADE_SPEC = TableSpec("trade", S.TRADE_FIELDS, ("part", "de_duplication_key"), ("part",))
ORDER_ITEM_SPEC = TableSpec("order_item", S.ORDER_ITEM_FIELDS, ("part", "de_duplication_key"),
                            ("part",))
SEND_SPEC = TableSpec("send", S.SEND_TABLE_FIELDS, ("dt", "primary_key"), ("dt",))
RECEIPT_SPEC = TableSpec("receipt", S.RECEIPT_TABLE_FIELDS, ("dt", "primary_key"), ("dt",))
MIXED_SEND_SPEC = TableSpec("mixed_send", S.MIXED_SEND_TABLE_FIELDS, ("dt", "primary_key"),
                            ("dt",))

TRADE_KEY_PARTS = ("uni_order_id", "uni_shop_id", "part")
ORDER_ITEM_KEY_PARTS = ("uni_order_item_id", "tenant", "part")
MESSAGE_COLUMNS = ["message_id", "topic", "topic_partition", "topic_offset", "arrival_time",
                   "value"]


def clock_column(clock: dt.datetime | None) -> Column:
    """The job clock as a TIMESTAMP: a fixed instant when given (replays agree), else now."""
    if clock is None:
        return F.current_timestamp()
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock)


def dedup_key(parts) -> Column:
    """Pipe-joined key; a null part is written as the text ``null``, empty text stays empty."""
    return F.concat_ws("|", *[F.coalesce(p if isinstance(p, Column) else F.col(p),
                                         F.lit("null")) for p in parts])


def partition_value(created: Column, grain: str = "month") -> Column:
    """``yyyy-MM`` or ``yyyy-MM-dd`` of a ``yyyy-MM-dd HH:mm:ss`` text; null when malformed."""
    fmt = "yyyy-MM" if grain == "month" else "yyyy-MM-dd"
    return F.date_format(parse_local_text(created), fmt)


def decode_order_messages(batch: DataFrame, fields, key_parts, topic: str | None = None
                          ) -> DataFrame:
    """Trade or order-item messages -> table rows with ``_status`` (ok or a reject reason).

    Blank values are dropped; values that are not one JSON object are rejected; rows with a
    blank ``created`` are dropped and a malformed or impossible ``created`` is rejected. The key
    uses the message's own ``part`` field; the table's ``part`` is the month of ``created``.
    """
    df = batch if topic is None else batch.where(F.col("topic") == topic)
    df = df.where(not_blank(F.col("value")))
    wire = [(n, k) for n, k in fields if n != "de_duplication_key"]
    df = (with_parsed(df, MESSAGE_COLUMNS, parse_object(F.col("value"), wire), "_p")
          .withColumn("_obj", is_parsed_object(F.col("_p"))))
    df = df.where(~F.col("_obj") | not_blank(F.col("_p.created")))
    part = partition_value(F.col("_p.created"))
    status = (F.when(~F.col("_obj"), F.lit("not_a_json_object"))
              .when(part.isNull(), F.lit("bad_created"))
              .otherwise(F.lit("ok")))
    body = [c for c, (n, _) in zip(typed(F.col("_p"), wire), wire) if n != "part"]
    return df.select(
        *MESSAGE_COLUMNS,
        status.alias(STATUS),
        dedup_key([F.col("_p").getField(p) for p in key_parts]).alias("de_duplication_key"),
        *body,
        part.alias("part"),
        arrival_struct().alias(ARRIVAL_COLUMN),
    )


def decode_trades(batch: DataFrame, topic: str | None = "std_trade") -> DataFrame:
    return decode_order_messages(batch, S.TRADE_FIELDS, TRADE_KEY_PARTS, topic)


def decode_order_items(batch: DataFrame, topic: str | None = "std_order_item") -> DataFrame:
    return decode_order_messages(batch, S.ORDER_ITEM_FIELDS, ORDER_ITEM_KEY_PARTS, topic)


def message_fields(batch: DataFrame, topic: str, fields) -> DataFrame:
    """Messages of ``topic`` with non-blank values, parsed once into text fields ``_p``, plus
    their top-level keys ``_keys`` and whether the value is one JSON object, ``_obj``."""
    df = batch.where((F.col("topic") == topic) & not_blank(F.col("value")))
    parsed = with_parsed(df, MESSAGE_COLUMNS, parse_object(F.col("value"), fields), "_p")
    return (with_parsed(parsed, [*MESSAGE_COLUMNS, "_p"], F.json_object_keys(F.col("value")),
                        "_keys").withColumn("_obj", is_parsed_object(F.col("_p"))))


def epoch_text_field(name: str, clock: Column, absent_is_clock: bool) -> Column:
    present = F.coalesce(F.array_contains(F.col("_keys"), F.lit(name)), F.lit(False))
    return lenient_epoch_text(F.col("_p").getField(name), present, clock, absent_is_clock)


def decode_sends(batch: DataFrame, clock: Column, topic: str = "note_send",
                 dt_from: str = "arrival") -> DataFrame:
    """SMS sends -> send-table rows with ``_status``.

    Undecodable values are logged to the quarantine and dropped; a null primary_key is rejected.
    Times become Shanghai ``yyyy-MM-dd HH:mm:ss``: explicit null stays null, blank or junk text
    is the clock, and an absent business_request_time or submit_system_time is the clock.
    ``dt`` is the Shanghai date of the message's arrival, which replays keep; with
    ``dt_from="send"`` it is the date of channel_send_time instead.
    """
    df = message_fields(batch, topic, S.SEND_FIELDS)
    clock_absent = {"business_request_time", "submit_system_time"}
    cols = []
    for (name, kind), col in zip(S.SEND_FIELDS, typed(F.col("_p"), S.SEND_FIELDS)):
        if name in S.SEND_TIME_FIELDS:
            cols.append(epoch_text_field(name, clock, name in clock_absent).alias(name))
        else:
            cols.append(col)
    status = (F.when(~F.col("_obj"), F.lit("not_a_json_object"))
              .when(F.col("_p.primary_key").isNull(), F.lit("null_primary_key"))
              .otherwise(F.lit("ok")))
    if dt_from == "send":
        out = df.select(*MESSAGE_COLUMNS, status.alias(STATUS), *cols)
        return out.select(
            *MESSAGE_COLUMNS,
            F.when(F.col("channel_send_time").isNull() & (F.col(STATUS) == "ok"),
                   F.lit("null_send_time")).otherwise(F.col(STATUS)).alias(STATUS),
            *[n for n, _ in S.SEND_FIELDS],
            F.substring(F.col("channel_send_time"), 1, 10).alias("dt"),
            arrival_struct().alias(ARRIVAL_COLUMN))
    return df.select(
        *MESSAGE_COLUMNS, status.alias(STATUS), *cols,
        local_text_from_ts(F.col("arrival_time"), SHANGHAI, "yyyy-MM-dd").alias("dt"),
        arrival_struct().alias(ARRIVAL_COLUMN),
    )


def decode_receipts(batch: DataFrame, clock: Column, topic: str = "note_receipt") -> DataFrame:
    """SMS receipts -> receipt-table rows with ``_status``; ``dt`` is the day of sp_send_time.

    A null primary_key or sp_send_time (explicit null or absent) is rejected.
    """
    df = message_fields(batch, topic, S.RECEIPT_FIELDS)
    cols = []
    for (name, kind), col in zip(S.RECEIPT_FIELDS, typed(F.col("_p"), S.RECEIPT_FIELDS)):
        if name in S.RECEIPT_TIME_FIELDS:
            cols.append(epoch_text_field(name, clock, name == "receive_system_time").alias(name))
        else:
            cols.append(col)
    df = df.select(*MESSAGE_COLUMNS, "_obj", "_p", "_keys", *cols)
    status = (F.when(~F.col("_obj"), F.lit("not_a_json_object"))
              .when(F.col("primary_key").isNull(), F.lit("null_primary_key"))
              .when(F.col("sp_send_time").isNull(), F.lit("null_sp_send_time"))
              .otherwise(F.lit("ok")))
    return df.select(
        *MESSAGE_COLUMNS, status.alias(STATUS), *[n for n, _ in S.RECEIPT_FIELDS],
        F.substring(F.col("sp_send_time"), 1, 10).alias("dt"),
        arrival_struct().alias(ARRIVAL_COLUMN),
    )


def _local_ts_or_null(raw: Column) -> Column:
    ms = F.when(digits_only(raw), raw.try_cast("bigint"))
    return F.when(ms.isNotNull() & epoch_ms_in_range(ms), local_ntz_from_ms(ms, SHANGHAI))


def route_sends(batch: DataFrame, topic: str = "note_send") -> DataFrame:
    """Keep the send records of a mixed stream."""
    return batch.where(F.col("topic") == topic)


def decode_mixed_sends(batch: DataFrame, clock: Column, topic: str = "note_send") -> DataFrame:
    """Sends of the mixed stream -> 19-column send-table rows enriched from ext_json.

    request_time and send_time are Shanghai local timestamps (null, blank or junk give null);
    full_name, campaign_id and nodeid come from ext_json; process_time is the clock in
    Shanghai; ``dt`` is the day of send_time, and a null send_time is rejected.
    """
    df = message_fields(route_sends(batch, topic), topic, S.SEND_FIELDS)
    df = df.select(
        *MESSAGE_COLUMNS, "_obj", *typed(F.col("_p"), S.SEND_FIELDS),
        _local_ts_or_null(F.col("_p.business_request_time")).alias("request_time"),
        _local_ts_or_null(F.col("_p.channel_send_time")).alias("send_time"),
    )
    df = promote_json_fields(df)
    status = (F.when(~F.col("_obj"), F.lit("not_a_json_object"))
              .when(F.col("primary_key").isNull(), F.lit("null_primary_key"))
              .when(F.col("send_time").isNull(), F.lit("null_send_time"))
              .otherwise(F.lit("ok")))
    return df.select(
        *MESSAGE_COLUMNS, status.alias(STATUS),
        *[n for n, _ in S.MIXED_SEND_TABLE_FIELDS if n not in ("process_time", "dt")],
        local_ntz_from_ts(clock, SHANGHAI).alias("process_time"),
        F.date_format(F.col("send_time"), "yyyy-MM-dd").alias("dt"),
        arrival_struct().alias(ARRIVAL_COLUMN),
    ).select(*MESSAGE_COLUMNS, STATUS, *[n for n, _ in S.MIXED_SEND_TABLE_FIELDS],
             ARRIVAL_COLUMN)


def landed_view(batch: DataFrame, spec: TableSpec, decode) -> DataFrame:
    """The rows a landing table holds after landing ``batch``, computed as one batch: the same
    decoding and the same last-arrival reduction, without writing the table. Reports that only
    need the landed rows use this instead of running the stream."""
    ok = decode(batch).where(F.col(STATUS) == "ok").select(*spec.stored_columns)
    return latest_per_key(ok, list(spec.keys), list(spec.order_by)).select(*spec.columns)


def land_topic(spark: SparkSession, topic_path: str, spec: TableSpec, decode, *,
               namespace: str | None = None, work_dir: str | None = None,
               max_files_per_trigger: int | None = None) -> LandingTable:
    """Run a landing stream over a topic dump folder (or file) until it is drained.

    Returns the landing table; ``work_dir`` holds the table, its checkpoint and quarantine.
    """
    work_dir = work_dir or new_work_dir(spark, f"land_{spec.name}")
    namespace = namespace or "landing_" + hashlib.sha1(work_dir.encode()).hexdigest()[:12]
    table = LandingTable(spark, namespace, spec, f"{work_dir}/table").create_if_missing()
    stream = stream_topic_dump(spark, topic_path, max_files_per_trigger)
    query = run_landing_stream(stream, decode, table, checkpoint=f"{work_dir}/checkpoint",
                               quarantine=f"{work_dir}/quarantine")
    query.awaitTermination()
    return table


def land_trades(spark: SparkSession, topic_path: str, **kw) -> LandingTable:
    return land_topic(spark, topic_path, TRADE_SPEC, decode_trades, **kw)


def land_order_items(spark: SparkSession, topic_path: str, **kw) -> LandingTable:
    return land_topic(spark, topic_path, ORDER_ITEM_SPEC, decode_order_items, **kw)


def land_message_sends(spark: SparkSession, topic_path: str, clock: dt.datetime | None = None,
                       **kw) -> LandingTable:
    c = clock_column(clock)
    return land_topic(spark, topic_path, SEND_SPEC, lambda b: decode_sends(b, c), **kw)


def land_message_receipts(spark: SparkSession, topic_path: str,
                          clock: dt.datetime | None = None, **kw) -> LandingTable:
    c = clock_column(clock)
    return land_topic(spark, topic_path, RECEIPT_SPEC, lambda b: decode_receipts(b, c), **kw)


def land_mixed_messages(spark: SparkSession, topic_path: str, clock: dt.datetime | None = None,
                        **kw) -> LandingTable:
    c = clock_column(clock)
    return land_topic(spark, topic_path, MIXED_SEND_SPEC, lambda b: decode_mixed_sends(b, c),
                      **kw)


# Jobs over a folder of input tables -------------------------------------------------------

def run_land_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades landed from ``trade_topic``: last arrival per month and deduplication key."""
    return land_trades(spark, table_path(base_dir, "trade_topic")).read()


def run_land_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items landed from ``order_item_topic``."""
    return land_order_items(spark, table_path(base_dir, "order_item_topic")).read()


def run_land_message_sends(spark: SparkSession, base_dir: str, clock: dt.datetime | None = None
                           ) -> DataFrame:
    """SMS sends landed from ``note_topic`` into the day-partitioned send table."""
    return land_message_sends(spark, table_path(base_dir, "note_topic"), clock=clock).read()


def run_land_message_receipts(spark: SparkSession, base_dir: str, clock: dt.datetime | None = None
                              ) -> DataFrame:
    """SMS receipts landed from ``note_topic``, partitioned by the receipt's send day."""
    return land_message_receipts(spark, table_path(base_dir, "note_topic"), clock=clock).read()


def run_land_mixed_messages(spark: SparkSession, base_dir: str, clock: dt.datetime | None = None
                            ) -> DataFrame:
    """Sends of the mixed SMS stream, enriched from ext_json, in the 19-column send table."""
    return land_mixed_messages(spark, table_path(base_dir, "note_topic"), clock=clock).read()
