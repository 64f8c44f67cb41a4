-- full_name, campid and nodeid lifted out of each send's ext_json text.
WITH s AS (
    SELECT message_id, json_extract_string(value, '$.primary_key') AS primary_key,
           json_extract_string(value, '$.ext_json') AS ext
    FROM note_topic
    WHERE topic = 'note_send' AND (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
),
checked AS (SELECT *, CASE WHEN (json_valid(ext) AND NOT regexp_matches(ext, ',\s*[}\]]\s*$')) THEN ext END AS parsed FROM s),
objects AS (SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS obj FROM checked)
SELECT message_id, primary_key,
       json_extract_string(obj, '$.full_name') AS full_name,
       json_extract_string(obj, '$.campid') AS campaign_id,
       json_extract_string(obj, '$.nodeid') AS nodeid
FROM objects
