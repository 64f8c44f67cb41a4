-- Distinct visitors per Shanghai day over click events and tracking logs.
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
, logs AS (SELECT json_extract_string(value, '$.properties.header.visitor_id') AS visitor_id, CASE WHEN regexp_full_match(json_extract_string(value, '$.server_time'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(json_extract_string(value, '$.server_time')) AS BIGINT) END AS server_time FROM tracking_topic WHERE (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT')
, seen AS (SELECT DISTINCT strftime(timezone('Asia/Shanghai', to_timestamp(server_time / 1000)), '%Y-%m-%d') AS day, visitor_id, src FROM (SELECT visitor_id, server_time, 'clicks' AS src FROM ev UNION ALL SELECT visitor_id, server_time, 'logs' FROM logs) WHERE server_time IS NOT NULL AND regexp_matches(coalesce(visitor_id, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))
SELECT day, count(DISTINCT visitor_id) AS visitors, count(*) FILTER (WHERE src = 'clicks') AS from_clicks, count(*) FILTER (WHERE src = 'logs') AS from_logs FROM seen GROUP BY day
