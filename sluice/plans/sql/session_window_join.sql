-- Sessions per orderId over the times of both inputs (gap five minutes), then pairs inside.
WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE orderId IS NOT NULL),
l AS (SELECT DISTINCT * FROM purchase_order_lines WHERE orderId IS NOT NULL),
t AS (SELECT DISTINCT orderId, serverTime AS t FROM o
      UNION SELECT DISTINCT orderId, serverTime FROM l),
flagged AS (
    SELECT orderId, t,
           CASE WHEN t - lag(t) OVER (PARTITION BY orderId ORDER BY t) <= 300000 THEN 0 ELSE 1 END
               AS new_session
    FROM t),
sid AS (
    SELECT orderId, t,
           sum(new_session) OVER (PARTITION BY orderId ORDER BY t
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM flagged),
starts AS (SELECT orderId, t, min(t) OVER (PARTITION BY orderId, s) AS session_start FROM sid)
SELECT make_timestamp(so.session_start * 1000) AS session_start, o.orderId, l.id AS line_id,
       l.quantity
FROM o
JOIN starts so ON so.orderId = o.orderId AND so.t = o.serverTime
JOIN l ON l.orderId = o.orderId
JOIN starts sl ON sl.orderId = l.orderId AND sl.t = l.serverTime
WHERE so.session_start = sl.session_start
