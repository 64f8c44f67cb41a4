-- Quantity so far at each ten-minute step of every hourly window with lines.
WITH w AS (SELECT DISTINCT serverTime // 3600000 AS h FROM purchase_order_lines),
steps AS (SELECT h, unnest(range(1, 7)) AS k FROM w)
SELECT make_timestamp(s.h * 3600000 * 1000) AS window_start,
       make_timestamp((s.h * 3600000 + s.k * 600000) * 1000) AS step_end,
       coalesce((SELECT sum(quantity) FROM purchase_order_lines l
                 WHERE l.serverTime // 3600000 = s.h
                   AND l.serverTime < s.h * 3600000 + s.k * 600000), 0) AS quantity_so_far
FROM steps s
