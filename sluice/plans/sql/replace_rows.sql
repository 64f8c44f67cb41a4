-- Last row by seq per key replaces the stored row; its nulls take the column defaults.
SELECT id, "timestamp", tag, coalesce(value, 0) AS value,
       coalesce(update_timestamp, 0) AS update_timestamp, coalesce(update_time, '') AS update_time
FROM metric_points
WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "timestamp", tag ORDER BY seq DESC) = 1
