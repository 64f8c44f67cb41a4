-- Full groups of five lines per sku in (serverTime, id, ...) order.
WITH numbered AS (
    SELECT sku, quantity,
           row_number() OVER (PARTITION BY sku ORDER BY serverTime, id, orderId, quantity,
                              purchasePrice, retailPrice, isGift) AS rn
    FROM purchase_order_lines
)
SELECT sku, (rn - 1) // 5 AS group_no, count(*) AS n, sum(coalesce(quantity, 0)) AS sum_quantity
FROM numbered
GROUP BY sku, (rn - 1) // 5
HAVING count(*) = 5
