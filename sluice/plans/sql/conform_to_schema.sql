-- Sends copied by name into the 19-column send-table schema; other columns null.
SELECT json_extract_string(value, '$."primary_key"') AS primary_key,
       json_extract_string(value, '$."user_name"') AS user_name,
       json_extract_string(value, '$."shop_key"') AS shop_key,
       json_extract_string(value, '$."business_type"') AS business_type,
       json_extract_string(value, '$."task_id"') AS task_id,
       json_extract_string(value, '$."subtask_id"') AS subtask_id,
       json_extract_string(value, '$."content"') AS content,
       json_extract_string(value, '$."receiver"') AS receiver,
       json_extract_string(value, '$."show_id"') AS show_id,
       json_extract_string(value, '$."gateway_id"') AS gateway_id,
       json_extract_string(value, '$."gateway_account"') AS gateway_account,
       CASE WHEN regexp_full_match(json_extract_string(value, '$."charge_submit_num"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."charge_submit_num"') AS BIGINT) END AS charge_submit_num,
       CAST(NULL AS TIMESTAMP) AS request_time,
       CAST(NULL AS TIMESTAMP) AS send_time,
       CAST(NULL AS VARCHAR) AS full_name,
       CAST(NULL AS VARCHAR) AS campaign_id,
       CAST(NULL AS VARCHAR) AS nodeid,
       CAST(NULL AS TIMESTAMP) AS process_time,
       CAST(NULL AS VARCHAR) AS dt
FROM note_topic WHERE topic = 'note_send' AND (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
