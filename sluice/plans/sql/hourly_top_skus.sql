-- Five most clicked SKUs per UTC hour, clicks deduplicated by uuid.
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
, firsts AS (SELECT * FROM ev WHERE regexp_matches(coalesce(uuid, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY arrival_time, topic_partition, topic_offset, message_id, line_no) = 1)
, params AS (SELECT uuid, server_time, unnest(CAST(json_extract(line, '$.body.parameters') AS JSON[])) AS p FROM firsts WHERE event_name = 'item.click' AND server_time IS NOT NULL)
, clicks AS (SELECT DISTINCT uuid, server_time, json_extract_string(p, '$.value') AS sku FROM params WHERE json_extract_string(p, '$.name') = 'sku')
, counts AS (SELECT make_timestamp((server_time // 3600000) * 3600000 * 1000) AS hour_start, sku, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY clicks DESC, sku) AS INTEGER) AS rank, sku, clicks FROM counts QUALIFY rank <= 5
