-- Receipt counters and times: digits-only text to long, anything else 0 (or null).
SELECT message_id,
       CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) ELSE 0 END
           AS sp_charge_submit_num,
       CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) ELSE 0 END
           AS sp_send_time,
       CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END
           AS sp_send_time_or_null
FROM (SELECT message_id, json_extract_string(value, '$.sp_charge_submit_num') AS c,
             json_extract_string(value, '$.sp_send_time') AS t
      FROM note_topic WHERE topic = 'note_receipt' AND (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT')
