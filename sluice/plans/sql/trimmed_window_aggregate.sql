-- Per tag and hourly window, only the three latest rows by (raw_time, seq).
WITH ranked AS (
    SELECT tag, (raw_time // 3600000) * 3600000 AS w, value,
           row_number() OVER (PARTITION BY tag, raw_time // 3600000
                              ORDER BY raw_time DESC, seq DESC) AS r
    FROM metric_points
)
SELECT tag, make_timestamp(w * 1000) AS window_start, count(*) AS kept, sum(value) AS sum_value
FROM ranked
WHERE r <= 3
GROUP BY tag, w
