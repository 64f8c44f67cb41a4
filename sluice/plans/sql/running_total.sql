-- Running quantity per order in (serverTime, id) order; copies are peers.
SELECT id, orderId, serverTime, quantity,
       sum(coalesce(quantity, 0)) OVER (PARTITION BY orderId ORDER BY serverTime, id
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_quantity
FROM purchase_order_lines
