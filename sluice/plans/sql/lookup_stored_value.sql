-- Each point updated at or after the split with the value stored for its key before it.
WITH store AS (
    SELECT "timestamp", tag, value
    FROM metric_points
    WHERE update_timestamp < 1710547200000 AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY "timestamp", tag
        ORDER BY (value IS NOT NULL AND value >= 0) DESC,
                 CASE WHEN value >= 0 THEN value ELSE -1 END DESC, seq DESC) = 1
)
SELECT p.seq, p."timestamp", p.tag, p.value, s.value AS stored_value
FROM metric_points p
LEFT JOIN store s ON p."timestamp" = s."timestamp" AND p.tag = s.tag
WHERE p.update_timestamp >= 1710547200000
