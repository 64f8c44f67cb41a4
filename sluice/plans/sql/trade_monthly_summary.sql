-- Trades and payment per month and order status, after keeping the last arrival per
-- (month of created, deduplication key). DuckDB over the topic dump registered as trade_topic.
WITH msgs AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time, value
    FROM trade_topic
    WHERE topic = 'std_trade'
      AND regexp_matches(value, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
objs AS (
    SELECT *,
           json_extract_string(value, '$.created') AS created,
           json_extract_string(value, '$.uni_order_id') AS uni_order_id,
           json_extract_string(value, '$.uni_shop_id') AS uni_shop_id,
           json_extract_string(value, '$.part') AS wire_part,
           json_extract_string(value, '$.order_status') AS order_status,
           TRY_CAST(json_extract_string(value, '$.payment') AS DOUBLE) AS payment
    FROM msgs
    WHERE (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
),
rows AS (
    SELECT *,
           strftime(try_strptime(created, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS part,
           coalesce(uni_order_id, 'null') || '|' || coalesce(uni_shop_id, 'null') || '|'
               || coalesce(wire_part, 'null') AS de_duplication_key
    FROM objs
    WHERE regexp_matches(coalesce(created, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
landed AS (
    SELECT * FROM rows
    WHERE part IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY part, de_duplication_key
        ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC, message_id DESC) = 1
)
SELECT part, order_status, count(*) AS n_trades, coalesce(sum(payment), 0.0) AS payment
FROM landed
GROUP BY part, order_status
