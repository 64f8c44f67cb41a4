-- Paid orders and their lines per one-minute window, with non-gift retail revenue.
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
l AS (SELECT DISTINCT * FROM purchase_order_lines)
SELECT make_timestamp((o.serverTime // 60000) * 60000 * 1000) AS window_start,
       count(DISTINCT o.orderId) AS n_orders, count(*) AS n_lines,
       coalesce(sum(CASE WHEN NOT l.isGift AND l.quantity IS NOT NULL
                         THEN l.quantity * l.retailPrice END), 0.0) AS revenue
FROM o JOIN l ON o.orderId = l.orderId AND o.serverTime // 60000 = l.serverTime // 60000
WHERE o.payStatus = 'paid'
GROUP BY o.serverTime // 60000
