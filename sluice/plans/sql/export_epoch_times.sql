-- Landed mixed sends with send_time (Shanghai wall clock) read back as UTC epoch ms.
WITH landed AS (
    WITH msgs AS (
        SELECT message_id, topic_partition, topic_offset, arrival_time, value FROM note_topic
        WHERE topic = 'note_send' AND regexp_matches(value, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') AND json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$') AND json_type(value) = 'OBJECT'
    ),
    rows AS (
        SELECT message_id, topic_partition, topic_offset, arrival_time,
               json_extract_string(value, '$.primary_key') AS primary_key,
               json_extract_string(value, '$.user_name') AS user_name,
               json_extract_string(value, '$.shop_key') AS shop_key,
               json_extract_string(value, '$.business_type') AS business_type,
               json_extract_string(value, '$.task_id') AS task_id,
               json_extract_string(value, '$.subtask_id') AS subtask_id,
               json_extract_string(value, '$.content') AS content,
               json_extract_string(value, '$.receiver') AS receiver,
               json_extract_string(value, '$.show_id') AS show_id,
               json_extract_string(value, '$.gateway_id') AS gateway_id,
               json_extract_string(value, '$.gateway_account') AS gateway_account,
               CASE WHEN regexp_full_match(json_extract_string(value, '$.charge_submit_num'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$.charge_submit_num') AS BIGINT) END AS charge_submit_num,
               CASE WHEN (regexp_full_match(json_extract_string(value, '$.business_request_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.business_request_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.business_request_time') AS BIGINT)))) END AS request_time,
               CASE WHEN (regexp_full_match(json_extract_string(value, '$.channel_send_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.channel_send_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.channel_send_time') AS BIGINT)))) END AS send_time,
               CASE WHEN json_valid(json_extract_string(value, '$.ext_json')) THEN json_extract_string(value, '$.ext_json') END AS ext_parsed
        FROM msgs
    ),
    enriched AS (
        SELECT *, CASE WHEN json_type(ext_parsed) = 'OBJECT' THEN ext_parsed END AS ext,
               strftime(send_time, '%Y-%m-%d') AS dt FROM rows
        WHERE primary_key IS NOT NULL AND send_time IS NOT NULL
    )
    SELECT primary_key, user_name, shop_key, business_type, task_id, subtask_id, content, receiver, show_id,
           gateway_id, gateway_account, charge_submit_num, request_time, send_time,
           json_extract_string(ext, '$.full_name') AS full_name, json_extract_string(ext, '$.campid') AS campaign_id,
           json_extract_string(ext, '$.nodeid') AS nodeid, dt
    FROM enriched
    QUALIFY row_number() OVER (PARTITION BY dt, primary_key
        ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC, message_id DESC) = 1
)
SELECT primary_key, dt, epoch_ms(send_time) AS send_ms FROM landed
