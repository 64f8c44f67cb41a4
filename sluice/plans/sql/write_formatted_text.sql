-- One "orderId = sku" line per order line, nulls printed as null.
SELECT coalesce(orderId, 'null') || ' = ' || coalesce(sku, 'null') AS line
FROM purchase_order_lines
