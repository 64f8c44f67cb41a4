-- Newest version of each order cell for orders that lines reference.
WITH cells AS (
    SELECT orderId AS row_key, q.qualifier, serverTime AS version, q.value
    FROM purchase_orders,
         LATERAL (VALUES ('serverTime', CAST(serverTime AS VARCHAR)), ('userId', userId),
                         ('orderStatus', orderStatus), ('payStatus', payStatus),
                         ('shipStatus', shipStatus), ('payType', payType)) q(qualifier, value)
    WHERE orderId IS NOT NULL AND q.value IS NOT NULL
),
one AS (SELECT row_key, qualifier, version, max(value) AS value FROM cells GROUP BY ALL)
SELECT row_key, qualifier, version, value FROM one
WHERE row_key IN (SELECT orderId FROM purchase_order_lines WHERE orderId IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) = 1
