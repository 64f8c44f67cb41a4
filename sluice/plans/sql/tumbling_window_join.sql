-- Distinct orders and lines of the same orderId in the same one-minute window.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
l AS (SELECT DISTINCT * FROM purchase_order_lines)
SELECT make_timestamp((o.serverTime // 60000) * 60000 * 1000) AS window_start, o.orderId,
       o.userId, l.id AS line_id, l.sku, l.quantity
FROM o JOIN l ON o.orderId = l.orderId AND o.serverTime // 60000 = l.serverTime // 60000
