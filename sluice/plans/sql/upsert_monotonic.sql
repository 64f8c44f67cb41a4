-- Never-decreasing store: greatest non-negative value (latest seq among ties), else latest row.
SELECT seq, id, "timestamp", tag, value, update_timestamp, update_time
FROM metric_points
WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY "timestamp", tag
    ORDER BY (value IS NOT NULL AND value >= 0) DESC,
             CASE WHEN value >= 0 THEN value ELSE -1 END DESC, seq DESC) = 1
