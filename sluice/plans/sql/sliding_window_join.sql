-- Order-line pairs once per shared two-minute window sliding every minute.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
l AS (SELECT DISTINCT * FROM purchase_order_lines),
ow AS (SELECT orderId, unnest([serverTime // 60000, serverTime // 60000 - 1]) AS w FROM o),
lw AS (SELECT orderId, id, quantity,
              unnest([serverTime // 60000, serverTime // 60000 - 1]) AS w FROM l)
SELECT make_timestamp(ow.w * 60000 * 1000) AS window_start, ow.orderId, lw.id AS line_id,
       lw.quantity
FROM ow JOIN lw ON ow.orderId = lw.orderId AND ow.w = lw.w
