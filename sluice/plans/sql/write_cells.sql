-- One cell per non-null order column, version serverTime, three greatest versions per cell.
WITH cells AS (
    SELECT orderId AS row_key, 'o' AS family, q.qualifier, serverTime AS version, q.value
    FROM purchase_orders,
         LATERAL (VALUES ('serverTime', CAST(serverTime AS VARCHAR)), ('userId', userId),
                         ('orderStatus', orderStatus), ('payStatus', payStatus),
                         ('shipStatus', shipStatus), ('payType', payType)) q(qualifier, value)
    WHERE orderId IS NOT NULL AND q.value IS NOT NULL
),
one AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM cells GROUP BY ALL)
SELECT * FROM one
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) <= 3
