-- Points after the cutoff or with a null time; the cutoff itself is deleted.
SELECT seq, id, "timestamp", tag, value, update_timestamp, update_time
FROM metric_points
WHERE "timestamp" IS NULL OR "timestamp" > 1710000000000
