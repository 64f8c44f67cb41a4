"""Record-level operators: splitting payloads, decoding, projecting and filling defaults.

All of them are narrow transformations (no shuffle), so they fuse into one whole-stage-codegen
stage with the scan and run the same on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sluice import schemas as S
from sluice.functions.json import (has_key, is_parsed_object, parse_map, parse_object,
                                   parse_record, typed, with_parsed)
from sluice.functions.text import blank_to_null, is_blank, not_blank
from sluice.functions.times import digits_only

MESSAGE_COLUMNS = ["message_id", "topic", "topic_partition", "topic_offset", "arrival_time"]


def drop_blank(df: DataFrame, column: str = "text") -> DataFrame:
    """Keep rows whose ``column`` has at least one non-whitespace character."""
    return df.where(not_blank(F.col(column)))


def split_payload_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """One row per non-blank ``\\n``-separated piece of ``value``.

    ``line_no`` is the 1-based position among all pieces of the message, blanks counted; the
    line itself is unchanged. Other columns are carried along.
    """
    keep = [c for c in df.columns if c != value]
    return (
        df.select(*keep, F.posexplode(F.split(F.col(value), "\n")).alias("pos", "line"))
        .where(not_blank(F.col("line")))
        .select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def _typed_struct(parsed: Column, fields) -> Column:
    """Struct of typed fields from a text struct; stays null when the struct is null."""
    return F.when(parsed.isNotNull(), F.struct(*typed(parsed, fields)))


def decode_events(lines: DataFrame, line: str = "line") -> DataFrame:
    """Decode click-event lines, dropping lines that are not one JSON object.

    Adds ``uuid``, ``server_time`` (bigint; numeric text accepted), ``source``, ``header``
    (typed struct, null when absent) and ``body`` (event_name, event_type, parameters, utm).
    """
    keep = [c for c in lines.columns if c != line]
    return (
        with_parsed(lines, keep, parse_record(F.col(line), S.event_wire_schema()), "_ev")
        .where(is_parsed_object(F.col("_ev")))
        .select(
            *keep,
            F.col("_ev.uuid").alias("uuid"),
            F.col("_ev.server_time").try_cast("bigint").alias("server_time"),
            F.col("_ev.source").alias("source"),
            _typed_struct(F.col("_ev.header"), S.EVENT_HEADER_FIELDS).alias("header"),
            F.col("_ev.body").alias("body"),
        )
    )


def event_lines(topic: DataFrame) -> DataFrame:
    """Click events of an event topic: split messages, decode lines, keep message columns."""
    return decode_events(split_payload_lines(topic))


def project_event(events: DataFrame) -> DataFrame:
    """uuid, server_time, token, visitor_id, platform; a null header gives nulls."""
    return events.select(
        "uuid", "server_time",
        F.col("header.token").alias("token"),
        F.col("header.visitor_id").alias("visitor_id"),
        F.col("header.platform").alias("platform"),
    )


def tag_events(events: DataFrame, suffix: str = ":test") -> DataFrame:
    """Suffix uuids and drop events without a visitor id; the full event stays for publishing."""
    return (
        events.where(F.col("header").isNotNull() & not_blank(F.col("header.visitor_id")))
        .withColumn("uuid", F.concat(F.col("uuid"), F.lit(suffix)))
    )


def fill_defaults(events: DataFrame, clock: Column) -> DataFrame:
    """Blank uuid -> random UUID, null time -> ``clock`` (epoch ms), null parts -> empty."""
    empty_header = F.struct(*[F.lit(None).cast(kind).alias(name)
                              for name, kind in S.EVENT_HEADER_FIELDS])
    params = F.coalesce(F.col("body.parameters"),
                        F.array().cast(S.PARAMETER_DDL))
    return events.select(
        *[c for c in events.columns if c not in ("uuid", "server_time", "header", "body")],
        F.when(is_blank(F.col("uuid")), F.expr("uuid()")).otherwise(F.col("uuid")).alias("uuid"),
        F.coalesce(F.col("server_time"), F.unix_millis(clock)).alias("server_time"),
        F.coalesce(F.col("header"), empty_header).alias("header"),
        F.struct(
            F.col("body.event_name").alias("event_name"),
            F.col("body.event_type").alias("event_type"),
            params.alias("parameters"),
            F.col("body.utm").alias("utm"),
        ).alias("body"),
    )


def flatten_event(events: DataFrame) -> DataFrame:
    """39 flat columns: uuid, server_time, source, the 33 header fields and three body fields."""
    return events.select(
        "uuid", "server_time", "source",
        *[F.col("header").getField(name).alias(name) for name, _ in S.EVENT_HEADER_FIELDS],
        F.col("body.event_name").alias("event_name"),
        F.col("body.event_type").alias("event_type"),
        F.col("body.parameters").alias("parameters"),
    )


def sku_values(events: DataFrame, name: str = "sku", parameters: str = "body.parameters"
               ) -> Column:
    """Distinct values of the parameters called ``name``, as an array."""
    return F.array_distinct(F.transform(
        F.filter(F.col(parameters), lambda p: p["name"] == F.lit(name)),
        lambda p: p["value"],
    ))


# Header fields of tracking logs that are read only from their `$`-prefixed variant.
DOLLAR_ONLY_FIELDS = [
    "browser_version", "referring_domain", "os", "os_version", "screen_width",
    "initial_referring_domain", "screen_height", "browser", "referrer", "device", "current_url",
    "lib_version", "initial_referrer", "model", "radio", "manufacturer", "carrier", "wifi",
    "app_build_number",
]


def decode_tracking_logs(topic: DataFrame, value: str = "value") -> DataFrame:
    """Tracking-log messages decoded with leaves as text; non-objects dropped."""
    keep = [c for c in topic.columns if c != value]
    log = parse_record(F.col(value), S.tracking_wire_schema())
    return with_parsed(topic, keep, log, "log").where(is_parsed_object(F.col("log")))


def normalize_tracking_log(logs: DataFrame) -> DataFrame:
    """Resolve identity aliases and `$` fields of decoded tracking logs in one projection.

    token is the header's distinct_id and user_name its token; platform falls back to the
    header's channel; app_version to `$app_version`; 19 fields come only from `$name`.
    All read the original header, so no alias feeds another.
    """
    h = F.col("log.properties.header")
    keep = [c for c in logs.columns if c != "log"]
    return logs.select(
        *keep,
        F.col("log.uuid").alias("uuid"),
        F.col("log.server_time").try_cast("bigint").alias("server_time"),
        h.getField("distinct_id").alias("token"),
        h.getField("token").alias("user_name"),
        F.coalesce(h.getField("platform"), h.getField("channel")).alias("platform"),
        h.getField("visitor_id").alias("visitor_id"),
        *[h.getField("$" + name).alias(name) for name in DOLLAR_ONLY_FIELDS],
        F.coalesce(h.getField("app_version"), h.getField("$app_version")).alias("app_version"),
    )


def decode_object(df: DataFrame, fields, value: str = "value", prefix: str = "") -> DataFrame:
    """Decode JSON object text into typed columns; rows that are not one object are dropped.

    Unknown fields are ignored; numeric text is read as a number; invalid numbers give null.
    """
    keep = [c for c in df.columns if c != value]
    return (
        with_parsed(df, [*keep, value], parse_object(F.col(value), fields), "_j")
        .where(is_parsed_object(F.col("_j")))
        .select(*keep, F.col(value), *[c.alias(prefix + n) for c, (n, _) in
                                       zip(typed(F.col("_j"), fields), fields)])
    )


def conform_to_schema(df: DataFrame, target_fields) -> DataFrame:
    """Copy same-named columns into the target schema, cast to its types; others are null."""
    have = set(df.columns)
    cols = []
    for name, kind in target_fields:
        if name in have:
            cols.append(F.col(name).try_cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def digits_or(c: Column, default: Column) -> Column:
    """Long value of digits-only text, otherwise ``default``."""
    return F.when(digits_only(c), c.try_cast("bigint")).otherwise(default)


def clean_numeric_columns(df: DataFrame, columns, default: int | None = 0) -> DataFrame:
    """Digits-only text -> long; anything else (signs, decimals, blanks, null) -> ``default``."""
    out = df
    for name in columns:
        out = out.withColumn(name, digits_or(F.col(name), F.lit(default).cast("bigint")))
    return out


def coerce_map_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Coerce loosely typed receipt records: blank text null, bad longs -1, blank doubles 0.0."""
    keep = [c for c in df.columns if c != value]

    def text(name):
        return blank_to_null(F.element_at(F.col("_m"), F.lit(name)))

    def long(name):
        raw = F.element_at(F.col("_m"), F.lit(name))
        return F.when(raw.isNull(), F.lit(None).cast("bigint")).otherwise(
            digits_or(raw, F.lit(-1).cast("bigint")))

    def double(name):
        raw = F.element_at(F.col("_m"), F.lit(name))
        return F.when(is_blank(raw), F.lit(0.0)).otherwise(raw.try_cast("double"))

    return (
        with_parsed(df, keep, parse_map(F.col(value)), "_m").where(F.col("_m").isNotNull())
        .select(
            *keep,
            text("primary_key").alias("primary_key"),
            text("sp_result").alias("sp_result"),
            long("sp_charge_submit_num").alias("sp_charge_submit_num"),
            long("sp_send_time").alias("sp_send_time"),
            double("sp_charge_submit_num").alias("charge"),
        )
    )


def promote_json_fields(df: DataFrame, source: str = "ext_json",
                        fields=(("full_name", "full_name"), ("campid", "campaign_id"),
                                ("nodeid", "nodeid"))) -> DataFrame:
    """Lift fields of a JSON object held as text into columns; non-objects give nulls."""
    parsed = parse_object(F.col(source), [(k, "string") for k, _ in fields])
    ok = is_parsed_object(parsed)
    return df.select(
        "*", *[F.when(ok, parsed.getField(k)).alias(alias) for k, alias in fields]
    )


def key_present(value: Column, key: str) -> Column:
    return F.coalesce(has_key(value, key), F.lit(False))
