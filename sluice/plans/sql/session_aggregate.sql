-- Visitor sessions closing after 30 minutes without events.
WITH pieces AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time,
           unnest(string_split(value, chr(10))) AS line,
           unnest(range(1, len(string_split(value, chr(10))) + 1)) AS line_no
    FROM event_topic
    WHERE value IS NOT NULL
),
lines AS (
    SELECT * FROM pieces
    WHERE regexp_matches(line, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') AND (json_valid(line) AND NOT regexp_matches(line, ',\s*[}\]]\s*$')) AND json_type(line) = 'OBJECT'
),
ev AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time, line_no, line,
           json_extract_string(line, '$.uuid') AS uuid,
           CASE WHEN regexp_full_match(json_extract_string(line, '$.server_time'),
                                       '\s*[+-]?[0-9]+\s*')
                THEN TRY_CAST(trim(json_extract_string(line, '$.server_time')) AS BIGINT)
           END AS server_time,
           json_extract_string(line, '$.header.token') AS token,
           json_extract_string(line, '$.header.visitor_id') AS visitor_id,
           json_extract_string(line, '$.header.platform') AS platform,
           json_extract_string(line, '$.body.event_name') AS event_name
    FROM lines
)
, t AS (SELECT visitor_id, server_time FROM ev WHERE server_time IS NOT NULL AND regexp_matches(coalesce(visitor_id, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))
, f AS (SELECT *, CASE WHEN server_time - lag(server_time) OVER (PARTITION BY visitor_id ORDER BY server_time) <= 1800000 THEN 0 ELSE 1 END AS new_s FROM t)
, s AS (SELECT *, sum(new_s) OVER (PARTITION BY visitor_id ORDER BY server_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT visitor_id, make_timestamp(min(server_time) * 1000) AS session_start, make_timestamp((max(server_time) + 1800000) * 1000) AS session_end, count(*) AS n FROM s GROUP BY visitor_id, sid
