-- Clock fixed at 2024-04-01 00:00:00 UTC (2024-04-01 08:00:00 in Shanghai).
-- Send times as Shanghai text; blank or junk is the clock, null stays null.
SELECT message_id,
       CASE WHEN json_extract(value, '$.business_request_time') IS NULL THEN '2024-04-01 08:00:00' WHEN json_type(value, '$.business_request_time') = 'NULL' THEN NULL WHEN (regexp_full_match(json_extract_string(value, '$.business_request_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.business_request_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.business_request_time') AS BIGINT)))), '%Y-%m-%d %H:%M:%S') ELSE '2024-04-01 08:00:00' END AS business_request_time,
       CASE WHEN json_extract(value, '$.channel_send_time') IS NULL THEN NULL WHEN json_type(value, '$.channel_send_time') = 'NULL' THEN NULL WHEN (regexp_full_match(json_extract_string(value, '$.channel_send_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.channel_send_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.channel_send_time') AS BIGINT)))), '%Y-%m-%d %H:%M:%S') ELSE '2024-04-01 08:00:00' END AS channel_send_time,
       CASE WHEN json_extract(value, '$.submit_system_time') IS NULL THEN '2024-04-01 08:00:00' WHEN json_type(value, '$.submit_system_time') = 'NULL' THEN NULL WHEN (regexp_full_match(json_extract_string(value, '$.submit_system_time'), '[0-9]+') AND TRY_CAST(json_extract_string(value, '$.submit_system_time') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) THEN strftime(timezone('Asia/Shanghai', timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(value, '$.submit_system_time') AS BIGINT)))), '%Y-%m-%d %H:%M:%S') ELSE '2024-04-01 08:00:00' END AS submit_system_time
FROM note_topic
WHERE topic = 'note_send' AND json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$') AND json_type(value) = 'OBJECT'
