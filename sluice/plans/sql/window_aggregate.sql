-- Lines, quantity and non-gift retail revenue per hourly window.
SELECT make_timestamp((serverTime // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp(((serverTime // 3600000) + 1) * 3600000 * 1000) AS window_end,
       count(*) AS n_lines, sum(quantity) AS quantity,
       sum(CASE WHEN NOT isGift AND quantity IS NOT NULL THEN quantity * retailPrice END)
           AS revenue
FROM purchase_order_lines
GROUP BY serverTime // 3600000
