"""Record and table schemas, as Spark DDL.

Wire names are kept as the producers send them. Decoding parses every leaf as text first and
casts afterwards (see :mod:`sluice.functions.json`), so numbers sent as text still decode.
"""

from __future__ import annotations

# Columns of a topic dump or a broker stream: one row per delivered message.
TOPIC_DDL = (
    "message_id bigint, topic string, topic_partition int, topic_offset bigint, "
    "arrival_time timestamp, value string"
)

# Arrival order of messages: ascending on these columns.
ARRIVAL_ORDER = ("arrival_time", "topic_partition", "topic_offset", "message_id")

# Click event header: the 33 fields in wire order.
EVENT_HEADER_FIELDS = [
    ("platform", "string"), ("visitor_id", "string"), ("session_id", "string"),
    ("token", "string"), ("action_time", "bigint"), ("os", "string"), ("os_version", "string"),
    ("lib", "string"), ("lib_version", "string"), ("ip", "string"), ("screen_height", "string"),
    ("screen_width", "string"), ("browser", "string"), ("browser_version", "string"),
    ("agent", "string"), ("referer", "string"), ("current_url", "string"),
    ("initial_referrer", "string"), ("initial_referring_domain", "string"),
    ("language", "string"), ("app_version", "string"), ("app_build_number", "string"),
    ("lat", "string"), ("lon", "string"), ("device", "string"), ("device_type", "string"),
    ("manufacturer", "string"), ("carrier", "string"), ("model", "string"), ("radio", "string"),
    ("wifi", "string"), ("device_language", "string"), ("app_language", "string"),
]

UTM_FIELDS = [
    ("utm_channel", "string"), ("utm_source", "string"), ("utm_medium", "string"),
    ("utm_campaign", "string"), ("utm_term", "string"), ("utm_content", "string"),
    ("utm_visittime", "string"),
]

PARAMETER_DDL = "array<struct<name:string,value:string>>"

# Tracking-log header: 60 fields, `$`-prefixed and plain variants side by side.
LOG_HEADER_FIELDS = [
    ("platform", "string"), ("$browser_version", "string"), ("browser_version", "string"),
    ("$referring_domain", "string"), ("referring_domain", "string"), ("$os", "string"),
    ("os", "string"), ("$os_version", "string"), ("os_version", "string"),
    ("$screen_width", "string"), ("screen_width", "string"),
    ("$initial_referring_domain", "string"), ("initial_referring_domain", "string"),
    ("$screen_height", "string"), ("screen_height", "string"), ("$browser", "string"),
    ("browser", "string"), ("user_agent", "string"), ("action_time", "bigint"),
    ("$referrer", "string"), ("referrer", "string"), ("token", "string"), ("$device", "string"),
    ("device", "string"), ("session_id", "string"), ("visitor_id", "string"),
    ("$current_url", "string"), ("current_url", "string"), ("distinct_id", "string"),
    ("$lib_version", "string"), ("lib_version", "string"), ("$initial_referrer", "string"),
    ("initial_referrer", "string"), ("mp_lib", "string"), ("mp_page", "string"),
    ("mp_referrer", "string"), ("mp_browser", "string"), ("mp_platform", "string"),
    ("ip", "string"), ("user_name", "string"), ("channel", "string"), ("app_version", "string"),
    ("device_type", "string"), ("device_id", "string"), ("page_name", "string"),
    ("lat", "string"), ("lon", "string"), ("$model", "string"), ("$app_version", "string"),
    ("$radio", "string"), ("$manufacturer", "string"), ("$carrier", "string"),
    ("$wifi", "string"), ("$app_build_number", "string"), ("model", "string"),
    ("radio", "string"), ("manufacturer", "string"), ("carrier", "string"), ("wifi", "string"),
    ("app_build_number", "string"),
]

LOG_PARAMETER_FIELDS = [
    ("attribute_name", "string"), ("name", "string"), ("parameter_id", "string"),
    ("selector", "string"), ("track_id", "string"), ("type", "string"), ("value", "string"),
    ("condition", "string"),
]

# Order header (trade): 60 columns of the landed table, in table order.
TRADE_FIELDS = [
    ("de_duplication_key", "string"), ("uni_order_id", "string"), ("data_from", "bigint"),
    ("partner", "string"), ("plat_code", "string"), ("order_id", "string"),
    ("uni_shop_id", "string"), ("uni_id", "string"), ("guide_id", "string"),
    ("shop_id", "string"), ("plat_account", "string"), ("total_fee", "double"),
    ("item_discount_fee", "double"), ("trade_discount_fee", "double"), ("adjust_fee", "double"),
    ("post_fee", "double"), ("discount_rate", "double"), ("payment_no_postfee", "double"),
    ("payment", "double"), ("pay_time", "string"), ("product_num", "bigint"),
    ("order_status", "string"), ("is_refund", "string"), ("refund_fee", "double"),
    ("insert_time", "string"), ("created", "string"), ("endtime", "string"),
    ("modified", "string"), ("trade_type", "string"), ("receiver_name", "string"),
    ("receiver_country", "string"), ("receiver_state", "string"), ("receiver_city", "string"),
    ("receiver_district", "string"), ("receiver_town", "string"),
    ("receiver_address", "string"), ("receiver_mobile", "string"), ("trade_source", "string"),
    ("delivery_type", "string"), ("consign_time", "string"), ("orders_num", "bigint"),
    ("is_presale", "bigint"), ("presale_status", "string"), ("first_fee_paytime", "string"),
    ("last_fee_paytime", "string"), ("first_paid_fee", "double"), ("tenant", "string"),
    ("tidb_modified", "string"), ("step_paid_fee", "double"), ("seller_flag", "string"),
    ("is_used_store_card", "bigint"), ("store_card_used", "double"),
    ("store_card_basic_used", "double"), ("store_card_expand_used", "double"),
    ("order_promotion_num", "bigint"), ("item_promotion_num", "bigint"),
    ("buyer_remark", "string"), ("seller_remark", "string"),
    ("trade_business_type", "string"), ("part", "string"),
]

# Order line (order item): 49 columns of the landed table, in table order.
ORDER_ITEM_FIELDS = [
    ("de_duplication_key", "string"), ("uni_order_item_id", "string"), ("data_from", "bigint"),
    ("partner", "string"), ("uni_order_id", "string"), ("plat_code", "string"),
    ("order_item_id", "string"), ("order_id", "string"), ("uni_shop_id", "string"),
    ("uni_id", "string"), ("shop_id", "string"), ("plat_account", "string"),
    ("outer_product_id", "string"), ("outer_sku_id", "string"), ("product_id", "string"),
    ("sku_id", "string"), ("product_num", "bigint"), ("price", "double"),
    ("discount_fee", "double"), ("adjust_fee", "double"), ("total_fee", "double"),
    ("receive_payment", "double"), ("payment", "double"), ("discount_price", "double"),
    ("item_discount_rate", "double"), ("is_refund", "bigint"), ("refund_status", "string"),
    ("uni_refund_status", "string"), ("refund_fee", "double"), ("uni_refund_id", "string"),
    ("refund_id", "string"), ("consign_time", "string"), ("logistics_company", "string"),
    ("logistics_no", "string"), ("created", "string"), ("pay_time", "string"),
    ("uni_product_id", "string"), ("order_status", "string"), ("trade_type", "string"),
    ("modified", "string"), ("tenant", "string"), ("tidb_modified", "string"),
    ("product_name", "string"), ("promotion_num", "bigint"), ("sku_properties_name", "string"),
    ("order_item_status", "string"), ("guider", "string"), ("buyer_is_rate", "string"),
    ("part", "string"),
]

# SMS send as sent on the wire: times are epoch milliseconds.
SEND_FIELDS = [
    ("primary_key", "string"), ("user_name", "string"), ("shop_key", "string"),
    ("business_type", "string"), ("task_id", "string"), ("subtask_id", "string"),
    ("content", "string"), ("receiver", "string"), ("show_id", "string"),
    ("gateway_id", "string"), ("gateway_account", "string"), ("mobile_type", "string"),
    ("charge_submit_num", "bigint"), ("ext_json", "string"),
    ("business_request_time", "bigint"), ("channel_send_time", "bigint"),
    ("submit_system_time", "bigint"),
]

SEND_TIME_FIELDS = ("business_request_time", "channel_send_time", "submit_system_time")

# SMS delivery receipt as sent on the wire.
RECEIPT_FIELDS = [
    ("primary_key", "string"), ("sp_result", "string"), ("sp_charge_submit_num", "bigint"),
    ("sp_send_time", "bigint"), ("channel_receive_time", "bigint"),
    ("receive_system_time", "bigint"),
]

RECEIPT_TIME_FIELDS = ("sp_send_time", "channel_receive_time", "receive_system_time")

# Landed send table: times as Shanghai text, partitioned by dt.
SEND_TABLE_FIELDS = [
    (name, "string" if name in SEND_TIME_FIELDS else kind) for name, kind in SEND_FIELDS
] + [("dt", "string")]

# Landed receipt table: times as Shanghai text, partitioned by dt.
RECEIPT_TABLE_FIELDS = [
    (name, "string" if name in RECEIPT_TIME_FIELDS else kind) for name, kind in RECEIPT_FIELDS
] + [("dt", "string")]

# Send table enriched from ext_json, target of the mixed-stream landing.
MIXED_SEND_TABLE_FIELDS = [
    ("primary_key", "string"), ("user_name", "string"), ("shop_key", "string"),
    ("business_type", "string"), ("task_id", "string"), ("subtask_id", "string"),
    ("content", "string"), ("receiver", "string"), ("show_id", "string"),
    ("gateway_id", "string"), ("gateway_account", "string"), ("charge_submit_num", "bigint"),
    ("request_time", "timestamp_ntz"), ("send_time", "timestamp_ntz"), ("full_name", "string"),
    ("campaign_id", "string"), ("nodeid", "string"), ("process_time", "timestamp_ntz"),
    ("dt", "string"),
]


def ddl(fields) -> str:
    """Spark DDL text for a list of ``(name, type)`` pairs; names are quoted."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


def as_text(fields):
    """The same field names with every type read as text, for lenient decoding."""
    return [(name, "string") for name, _ in fields]


def event_wire_schema() -> str:
    """Click event with every leaf as text; nested parts keep their shape."""
    header = ddl(as_text(EVENT_HEADER_FIELDS))
    utm = ddl(UTM_FIELDS)
    return (
        f"uuid string, server_time string, source string, header struct<{header}>, "
        f"body struct<event_name: string, event_type: string, parameters: {PARAMETER_DDL}, "
        f"utm: struct<{utm}>>"
    )


def tracking_wire_schema() -> str:
    """Tracking log with every leaf as text."""
    header = ddl(as_text(LOG_HEADER_FIELDS))
    param = ddl(LOG_PARAMETER_FIELDS)
    utm = ddl(UTM_FIELDS)
    body = (
        "event_pagekey string, event_name string, event_memo string, event_type string, "
        f"event_elements array<string>, event_track_type string, "
        f"event_parameters array<struct<{param}>>, utm array<struct<{utm}>>"
    )
    return (
        "uuid string, channel string, event string, "
        f"properties struct<header: struct<{header}>, body: struct<{body}>>, "
        "server_time string, user_agent string, ip string, language string"
    )
