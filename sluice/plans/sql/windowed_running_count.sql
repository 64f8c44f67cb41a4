-- Words per ten-second window with each word's running total over its windows.
WITH w AS (
    SELECT line_id, server_time,
           list_filter(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
    FROM text_lines WHERE text IS NOT NULL
),
occ AS (SELECT server_time, unnest(ws) AS word FROM w),
c AS (SELECT word, server_time // 10000 AS s, count(*) AS n FROM occ GROUP BY ALL)
SELECT word, make_timestamp(s * 10000 * 1000) AS window_start,
       make_timestamp((s + 1) * 10000 * 1000) AS window_end, n,
       sum(n) OVER (PARTITION BY word ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_total
FROM c
