-- Month of each trade's created time; malformed or impossible times rejected.
SELECT message_id, json_extract_string(value, '$.created') AS created,
       strftime(try_strptime(json_extract_string(value, '$.created'), '%Y-%m-%d %H:%M:%S'),
                '%Y-%m') AS part,
       try_strptime(json_extract_string(value, '$.created'), '%Y-%m-%d %H:%M:%S') IS NULL
           AS rejected
FROM trade_topic
WHERE (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
