-- Distinct visitors per Shanghai day reaching each funnel event, and viewers who ordered.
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
),
seen AS (
    SELECT DISTINCT strftime(timezone('Asia/Shanghai', to_timestamp(server_time / 1000)), '%Y-%m-%d') AS day,
           visitor_id, event_name
    FROM ev
    WHERE server_time IS NOT NULL AND regexp_matches(coalesce(visitor_id, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
      AND event_name IN ('page.view', 'item.click', 'cart.add', 'order.submit')
),
visitors AS (
    SELECT day, visitor_id, bool_or(event_name = 'page.view') AS v,
           bool_or(event_name = 'item.click') AS k, bool_or(event_name = 'cart.add') AS c,
           bool_or(event_name = 'order.submit') AS o
    FROM seen GROUP BY day, visitor_id
)
SELECT day, count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE k) AS clicked,
       count(*) FILTER (WHERE c) AS carted, count(*) FILTER (WHERE o) AS ordered,
       CASE WHEN count(*) FILTER (WHERE v) > 0
            THEN count(*) FILTER (WHERE v AND o) / count(*) FILTER (WHERE v) END AS view_to_order
FROM visitors GROUP BY day
