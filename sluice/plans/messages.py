"""SMS send and receipt jobs over the note topic, and per-message decoding jobs.

Per-message jobs are narrow (one projection over the topic). The matching of sends to receipts
is an equi-join on primary_key with a time-range condition, after both sides are reduced to
one row per key by the landing jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice import schemas as S
from sluice.config import SHANGHAI, new_work_dir
from sluice.functions.crypto import decrypt_text, encrypt_text
from sluice.functions.json import is_parsed_object, parse_object, with_parsed
from sluice.functions.times import epoch_ms_from_local, local_text_from_ts, parse_local_text
from sluice.operators import records as R
from sluice.plans.landing import (RECEIPT_SPEC, SEND_SPEC, clock_column, decode_receipts,
                                  decode_sends, epoch_text_field, land_mixed_messages,
                                  landed_view, message_fields)
from sluice.sinks.topics import TopicSink
from sluice.sources.topics import read_table, read_topic_pattern, read_topics, table_path


def _sends(spark: SparkSession, base_dir: str) -> DataFrame:
    """note_send messages decoded as JSON objects, one row per message."""
    topic = read_table(spark, base_dir, "note_topic").where(F.col("topic") == "note_send")
    return R.decode_object(topic, S.SEND_FIELDS)


def _receipt_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "note_topic").where(F.col("topic") == "note_receipt")


def run_normalize_epoch_times(spark: SparkSession, base_dir: str,
                              clock: dt.datetime | None = None) -> DataFrame:
    """Send times as Shanghai ``yyyy-MM-dd HH:mm:ss``; blank or junk is the clock."""
    c = clock_column(clock)
    sends = message_fields(read_table(spark, base_dir, "note_topic"), "note_send", S.SEND_FIELDS)
    return sends.where(F.col("_obj")).select(
        "message_id",
        *[epoch_text_field(n, c, n != "channel_send_time").alias(n) for n in S.SEND_TIME_FIELDS])


def run_promote_json_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """full_name, campaign_id and nodeid lifted out of each send's ext_json text."""
    return R.promote_json_fields(_sends(spark, base_dir)).select(
        "message_id", "primary_key", "full_name", "campaign_id", "nodeid")


def run_conform_to_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sends copied into the 19-column send-table schema by name; other columns null."""
    sends = _sends(spark, base_dir)
    return R.conform_to_schema(sends, S.MIXED_SEND_TABLE_FIELDS)


def run_coerce_map_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts read as name-to-text maps and coerced into typed fields."""
    return R.coerce_map_records(_receipt_values(spark, base_dir)).select(
        "message_id", "primary_key", "sp_result", "sp_charge_submit_num", "sp_send_time",
        "charge")


def run_clean_numeric_columns(spark: SparkSession, base_dir: str, default: int = 0
                              ) -> DataFrame:
    """Receipt counters and times: digits-only text to long, anything else the default."""
    fields = [("sp_charge_submit_num", "string"), ("sp_send_time", "string")]
    parsed = with_parsed(_receipt_values(spark, base_dir), ["message_id"],
                         parse_object(F.col("value"), fields), "_p")
    raw = parsed.where(is_parsed_object(F.col("_p"))).select(
        "message_id", "_p.sp_charge_submit_num", "_p.sp_send_time",
        F.col("_p.sp_send_time").alias("sp_send_time_or_null"))
    cleaned = R.clean_numeric_columns(raw, ["sp_charge_submit_num", "sp_send_time"], default)
    return R.clean_numeric_columns(cleaned, ["sp_send_time_or_null"], None)


def run_encrypt_columns(spark: SparkSession, base_dir: str, password: str = "1234"
                        ) -> DataFrame:
    """Each send's receiver encrypted (AES-128-ECB, PKCS5, Base64)."""
    return _sends(spark, base_dir).select(
        "message_id", encrypt_text(F.col("receiver"), password).alias("receiver_enc"))


def decrypt_receivers(encrypted: DataFrame, password: str = "1234") -> DataFrame:
    """message_id and receiver_plain from a frame of message_id and receiver_enc."""
    return encrypted.select("message_id",
                            decrypt_text(F.col("receiver_enc"), password).alias("receiver_plain"))


def run_assign_arrival_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with its broker arrival time and the Shanghai day of it."""
    return read_table(spark, base_dir, "note_topic").select(
        "message_id", "arrival_time",
        local_text_from_ts(F.col("arrival_time"), SHANGHAI, "yyyy-MM-dd").alias("arrival_day"))


def _drain_to_parquet(stream: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Run a stream to the end into a fresh Parquet folder and read the folder back."""
    work = new_work_dir(spark, name)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start(f"{work}/data"))
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/data")


def run_read_topics(spark: SparkSession, base_dir: str,
                    topics: str = "note_send,note_receipt") -> DataFrame:
    """Messages of the listed topics, read as a stream from the earliest offset."""
    stream = read_topics(spark, topics, path=table_path(base_dir, "note_topic"))
    return _drain_to_parquet(stream, spark, "read_topics")


def run_read_topic_pattern(spark: SparkSession, base_dir: str, pattern: str = "note_.*"
                           ) -> DataFrame:
    """Messages of every topic whose whole name matches ``pattern``, read as a stream."""
    stream = read_topic_pattern(spark, pattern, path=table_path(base_dir, "note_topic"),
                                starting="earliest")
    return _drain_to_parquet(stream, spark, "read_topic_pattern")


# Default target topic of each SMS record kind, and the kind carried by each source topic.
DEFAULT_ROUTES = {"send": "sms_send_ods", "receipt": "sms_receipt_ods"}
KIND_OF_TOPIC = {"note_send": "send", "note_receipt": "receipt"}


def route_by_type(messages: DataFrame, routes: dict | None = None,
                  kinds: dict | None = None) -> DataFrame:
    """``target_topic`` for each message from a kind -> topic mapping; unmapped kinds dropped."""
    routes = DEFAULT_ROUTES if routes is None else routes
    kinds = KIND_OF_TOPIC if kinds is None else kinds
    kind = F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])[F.col("topic")]
    target = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])[kind] \
        if routes else F.lit(None).cast("string")
    return messages.withColumn("target_topic", target).where(F.col("target_topic").isNotNull())


def run_route_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The note topic split into one target topic per record kind, in one write."""
    routed = route_by_type(read_table(spark, base_dir, "note_topic"))
    sink = TopicSink(new_work_dir(spark, "route_by_type"))
    sink.write(routed.select("message_id", "target_topic", "value",
                             F.col("value").alias("key")), topic_col="target_topic")
    return sink.read().select("message_id", F.col("topic").alias("target_topic"), "value")


def _landed_pairs(spark: SparkSession, base_dir: str, clock: dt.datetime | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Landed send and receipt rows of the note topic (batch view of the landing tables)."""
    c = clock_column(clock)
    notes = read_table(spark, base_dir, "note_topic")
    sends = landed_view(notes, SEND_SPEC, lambda b: decode_sends(b, c))
    receipts = landed_view(notes, RECEIPT_SPEC, lambda b: decode_receipts(b, c))
    return sends, receipts


def interval_match(sends: DataFrame, receipts: DataFrame, lower_ms: int = -24 * 3600 * 1000,
                   upper_ms: int = 3600 * 1000) -> DataFrame:
    """Left outer match of sends to receipts on primary_key where the receipt's send time is
    within ``[lower, upper]`` of the send's channel_send_time (both Shanghai text)."""
    s = sends.select(
        "primary_key", F.col("dt").alias("send_dt"), "channel_send_time", "gateway_id",
        epoch_ms_from_local(parse_local_text(F.col("channel_send_time")), SHANGHAI)
        .alias("_s_ms"))
    r = receipts.select(
        F.col("primary_key").alias("_r_key"), "sp_send_time", "sp_result",
        "channel_receive_time",
        epoch_ms_from_local(parse_local_text(F.col("sp_send_time")), SHANGHAI).alias("_r_ms"))
    delta = F.col("_r_ms") - F.col("_s_ms")
    cond = ((F.col("primary_key") == F.col("_r_key"))
            & delta.between(F.lit(lower_ms), F.lit(upper_ms)))
    return s.join(r, cond, "left")


def run_interval_match(spark: SparkSession, base_dir: str, clock: dt.datetime | None = None
                       ) -> DataFrame:
    """Landed sends matched to landed receipts within [-24 h, +1 h] of the send time."""
    sends, receipts = _landed_pairs(spark, base_dir, clock)
    return interval_match(sends, receipts).select(
        "primary_key", "send_dt", "channel_send_time", "sp_send_time", "sp_result")


def run_message_delivery_report(spark: SparkSession, base_dir: str,
                                clock: dt.datetime | None = None) -> DataFrame:
    """Per send day and gateway: sends, sends with a receipt, sends reported delivered."""
    sends, receipts = _landed_pairs(spark, base_dir, clock)
    matched = interval_match(sends, receipts)
    delivered = F.lower(F.trim(F.col("sp_result"))) == "true"
    per_send = matched.groupBy("send_dt", "gateway_id", "primary_key").agg(
        F.max(F.col("_r_key").isNotNull()).alias("receipted"),
        F.max(F.coalesce(delivered, F.lit(False))).alias("delivered"))
    return per_send.groupBy("send_dt", "gateway_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count(F.when(F.col("receipted"), 1)).alias("receipted"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered"),
    ).withColumn("delivery_rate", F.col("delivered") / F.col("sends"))


def run_approx_receipt_delay_quantiles(spark: SparkSession, base_dir: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt delay (seconds) per gateway."""
    sends, receipts = _landed_pairs(spark, base_dir)
    matched = interval_match(sends, receipts).where(F.col("_r_key").isNotNull())
    recv_ms = epoch_ms_from_local(parse_local_text(F.col("channel_receive_time")), SHANGHAI)
    delay = ((recv_ms - F.col("_s_ms")) / F.lit(1000.0)).alias("delay")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (matched.where(recv_ms.isNotNull() & F.col("_s_ms").isNotNull())
            .groupBy("gateway_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("gateway_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def run_export_epoch_times(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Landed mixed sends with send_time turned back into epoch ms, read in ``zone``."""
    landed = land_mixed_messages(spark, table_path(base_dir, "note_topic")).read()
    return landed.select("primary_key", "dt",
                         epoch_ms_from_local(F.col("send_time"), zone).alias("send_ms"))
