-- Orders appended into the selected columns of the target table.
SELECT orderId AS order_id, userId AS user_id, orderStatus AS order_status,
       serverTime AS server_time
FROM purchase_orders
