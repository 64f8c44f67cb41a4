-- Clock fixed at 2024-04-01 00:00:00 UTC (2024-04-01 08:00:00 in Shanghai).
-- SMS receipts landed: last arrival per (day of sp_send_time, primary_key).
WITH msgs AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time, value FROM note_topic
    WHERE topic = 'note_receipt' AND regexp_matches(value, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') AND json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$') AND json_type(value) = 'OBJECT'
),
rows AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time,
           json_extract_string(value, '$.primary_key') AS primary_key,
           json_extract_string(value, '$.sp_result') AS sp_result,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.sp_charge_submit_num'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$.sp_charge_submit_num') AS BIGINT) END AS sp_charge_submit_num,
           CASE WHEN json_extract(value, '$.sp_send_time') IS NULL THEN NULL WHEN json_type(value, '$.sp_send_time') = 'NULL' THEN NULL WHEN (regexp_full_match(json_extract_string(value, '$.sp_send_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.sp_send_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.sp_send_time') AS BIGINT)))), '%Y-%m-%d %H:%M:%S') ELSE '2024-04-01 08:00:00' END AS sp_send_time,
           CASE WHEN json_extract(value, '$.channel_receive_time') IS NULL THEN NULL WHEN json_type(value, '$.channel_receive_time') = 'NULL' THEN NULL WHEN (regexp_full_match(json_extract_string(value, '$.channel_receive_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.channel_receive_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.channel_receive_time') AS BIGINT)))), '%Y-%m-%d %H:%M:%S') ELSE '2024-04-01 08:00:00' END AS channel_receive_time,
           CASE WHEN json_extract(value, '$.receive_system_time') IS NULL THEN '2024-04-01 08:00:00' WHEN json_type(value, '$.receive_system_time') = 'NULL' THEN NULL WHEN (regexp_full_match(json_extract_string(value, '$.receive_system_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.receive_system_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.receive_system_time') AS BIGINT)))), '%Y-%m-%d %H:%M:%S') ELSE '2024-04-01 08:00:00' END AS receive_system_time
    FROM msgs
),
dated AS (SELECT *, substr(sp_send_time, 1, 10) AS dt FROM rows
           WHERE primary_key IS NOT NULL AND sp_send_time IS NOT NULL)
SELECT primary_key, sp_result, sp_charge_submit_num, sp_send_time, channel_receive_time, receive_system_time, dt FROM dated
QUALIFY row_number() OVER (PARTITION BY dt, primary_key
    ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC, message_id DESC) = 1
