-- Pipe-joined deduplication key of every trade message that is one JSON object.
SELECT message_id,
       coalesce(json_extract_string(value, '$.uni_order_id'), 'null') || '|'
           || coalesce(json_extract_string(value, '$.uni_shop_id'), 'null') || '|'
           || coalesce(json_extract_string(value, '$.part'), 'null') AS key
FROM trade_topic
WHERE (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
