-- Word occurrences per 60 s window sliding every 5 s.
WITH w AS (
    SELECT line_id, server_time,
           list_filter(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
    FROM text_lines WHERE text IS NOT NULL
),
occ AS (SELECT server_time, unnest(ws) AS word FROM w),
win AS (SELECT word, unnest(range(server_time // 5000 - 11, server_time // 5000 + 1)) AS s FROM occ)
SELECT make_timestamp(s * 5000 * 1000) AS window_start,
       make_timestamp((s * 5000 + 60000) * 1000) AS window_end, word, count(*) AS n
FROM win GROUP BY word, s
