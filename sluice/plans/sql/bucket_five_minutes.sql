-- Metric points per tag and five-minute Los Angeles bucket: seconds dropped, minute rounded up.
SELECT tag,
       strftime(timezone('America/Los_Angeles',
                to_timestamp(ceil(floor(raw_time / 60000) / 5) * 5 * 60)), '%Y%m%d%H%M') AS bucket,
       count(*) AS n, sum(value) AS sum_value
FROM metric_points
GROUP BY ALL
