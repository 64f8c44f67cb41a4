-- Last row by seq per (timestamp, tag); a null timestamp is one key value.
SELECT seq, id, "timestamp", tag, value, update_timestamp, update_time
FROM metric_points
QUALIFY row_number() OVER (PARTITION BY "timestamp", tag ORDER BY seq DESC) = 1
