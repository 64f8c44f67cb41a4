-- Metric points per tag and truncated Los Angeles minute.
SELECT tag,
       strftime(timezone('America/Los_Angeles', to_timestamp(floor(raw_time / 1000))),
                '%Y%m%d%H%M') AS bucket,
       count(*) AS n, sum(value) AS sum_value, max(value) AS max_value
FROM metric_points
GROUP BY ALL
