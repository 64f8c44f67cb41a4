-- Order items landed: last arrival per (month of created, deduplication key), 49 columns.
WITH msgs AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time, value
    FROM order_item_topic
    WHERE topic = 'std_order_item' AND regexp_matches(value, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
      AND (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
      AND regexp_matches(coalesce(json_extract_string(value, '$.created'), ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
decoded AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time,
           coalesce(json_extract_string(value, '$."uni_order_item_id"'), 'null') || '|' || coalesce(json_extract_string(value, '$."tenant"'), 'null') || '|' || coalesce(json_extract_string(value, '$."part"'), 'null') AS de_duplication_key,
           json_extract_string(value, '$."uni_order_item_id"') AS uni_order_item_id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."data_from"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."data_from"') AS BIGINT) END AS data_from,
           json_extract_string(value, '$."partner"') AS partner,
           json_extract_string(value, '$."uni_order_id"') AS uni_order_id,
           json_extract_string(value, '$."plat_code"') AS plat_code,
           json_extract_string(value, '$."order_item_id"') AS order_item_id,
           json_extract_string(value, '$."order_id"') AS order_id,
           json_extract_string(value, '$."uni_shop_id"') AS uni_shop_id,
           json_extract_string(value, '$."uni_id"') AS uni_id,
           json_extract_string(value, '$."shop_id"') AS shop_id,
           json_extract_string(value, '$."plat_account"') AS plat_account,
           json_extract_string(value, '$."outer_product_id"') AS outer_product_id,
           json_extract_string(value, '$."outer_sku_id"') AS outer_sku_id,
           json_extract_string(value, '$."product_id"') AS product_id,
           json_extract_string(value, '$."sku_id"') AS sku_id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."product_num"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."product_num"') AS BIGINT) END AS product_num,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."price"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."price"') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."discount_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."discount_fee"') AS DOUBLE) END AS discount_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."adjust_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."adjust_fee"') AS DOUBLE) END AS adjust_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."total_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."total_fee"') AS DOUBLE) END AS total_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."receive_payment"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."receive_payment"') AS DOUBLE) END AS receive_payment,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."payment"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."payment"') AS DOUBLE) END AS payment,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."discount_price"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."discount_price"') AS DOUBLE) END AS discount_price,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."item_discount_rate"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."item_discount_rate"') AS DOUBLE) END AS item_discount_rate,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."is_refund"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."is_refund"') AS BIGINT) END AS is_refund,
           json_extract_string(value, '$."refund_status"') AS refund_status,
           json_extract_string(value, '$."uni_refund_status"') AS uni_refund_status,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."refund_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."refund_fee"') AS DOUBLE) END AS refund_fee,
           json_extract_string(value, '$."uni_refund_id"') AS uni_refund_id,
           json_extract_string(value, '$."refund_id"') AS refund_id,
           json_extract_string(value, '$."consign_time"') AS consign_time,
           json_extract_string(value, '$."logistics_company"') AS logistics_company,
           json_extract_string(value, '$."logistics_no"') AS logistics_no,
           json_extract_string(value, '$."created"') AS created,
           json_extract_string(value, '$."pay_time"') AS pay_time,
           json_extract_string(value, '$."uni_product_id"') AS uni_product_id,
           json_extract_string(value, '$."order_status"') AS order_status,
           json_extract_string(value, '$."trade_type"') AS trade_type,
           json_extract_string(value, '$."modified"') AS modified,
           json_extract_string(value, '$."tenant"') AS tenant,
           json_extract_string(value, '$."tidb_modified"') AS tidb_modified,
           json_extract_string(value, '$."product_name"') AS product_name,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."promotion_num"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."promotion_num"') AS BIGINT) END AS promotion_num,
           json_extract_string(value, '$."sku_properties_name"') AS sku_properties_name,
           json_extract_string(value, '$."order_item_status"') AS order_item_status,
           json_extract_string(value, '$."guider"') AS guider,
           json_extract_string(value, '$."buyer_is_rate"') AS buyer_is_rate,
           strftime(try_strptime(json_extract_string(value, '$.created'), '%Y-%m-%d %H:%M:%S'),
                    '%Y-%m') AS part
    FROM msgs
)
SELECT de_duplication_key, uni_order_item_id, data_from, partner, uni_order_id, plat_code, order_item_id, order_id, uni_shop_id, uni_id, shop_id, plat_account, outer_product_id, outer_sku_id, product_id, sku_id, product_num, price, discount_fee, adjust_fee, total_fee, receive_payment, payment, discount_price, item_discount_rate, is_refund, refund_status, uni_refund_status, refund_fee, uni_refund_id, refund_id, consign_time, logistics_company, logistics_no, created, pay_time, uni_product_id, order_status, trade_type, modified, tenant, tidb_modified, product_name, promotion_num, sku_properties_name, order_item_status, guider, buyer_is_rate, part
FROM decoded
WHERE part IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY part, de_duplication_key
    ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC, message_id DESC) = 1
