-- Trades landed: last arrival per (month of created, deduplication key), all 60 columns.
WITH msgs AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time, value
    FROM trade_topic
    WHERE topic = 'std_trade' AND regexp_matches(value, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
      AND (json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]\s*$')) AND json_type(value) = 'OBJECT'
      AND regexp_matches(coalesce(json_extract_string(value, '$.created'), ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
),
decoded AS (
    SELECT message_id, topic_partition, topic_offset, arrival_time,
           coalesce(json_extract_string(value, '$."uni_order_id"'), 'null') || '|' || coalesce(json_extract_string(value, '$."uni_shop_id"'), 'null') || '|' || coalesce(json_extract_string(value, '$."part"'), 'null') AS de_duplication_key,
           json_extract_string(value, '$."uni_order_id"') AS uni_order_id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."data_from"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."data_from"') AS BIGINT) END AS data_from,
           json_extract_string(value, '$."partner"') AS partner,
           json_extract_string(value, '$."plat_code"') AS plat_code,
           json_extract_string(value, '$."order_id"') AS order_id,
           json_extract_string(value, '$."uni_shop_id"') AS uni_shop_id,
           json_extract_string(value, '$."uni_id"') AS uni_id,
           json_extract_string(value, '$."guide_id"') AS guide_id,
           json_extract_string(value, '$."shop_id"') AS shop_id,
           json_extract_string(value, '$."plat_account"') AS plat_account,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."total_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."total_fee"') AS DOUBLE) END AS total_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."item_discount_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."item_discount_fee"') AS DOUBLE) END AS item_discount_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."trade_discount_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."trade_discount_fee"') AS DOUBLE) END AS trade_discount_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."adjust_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."adjust_fee"') AS DOUBLE) END AS adjust_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."post_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."post_fee"') AS DOUBLE) END AS post_fee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."discount_rate"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."discount_rate"') AS DOUBLE) END AS discount_rate,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."payment_no_postfee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."payment_no_postfee"') AS DOUBLE) END AS payment_no_postfee,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."payment"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."payment"') AS DOUBLE) END AS payment,
           json_extract_string(value, '$."pay_time"') AS pay_time,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."product_num"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."product_num"') AS BIGINT) END AS product_num,
           json_extract_string(value, '$."order_status"') AS order_status,
           json_extract_string(value, '$."is_refund"') AS is_refund,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."refund_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."refund_fee"') AS DOUBLE) END AS refund_fee,
           json_extract_string(value, '$."insert_time"') AS insert_time,
           json_extract_string(value, '$."created"') AS created,
           json_extract_string(value, '$."endtime"') AS endtime,
           json_extract_string(value, '$."modified"') AS modified,
           json_extract_string(value, '$."trade_type"') AS trade_type,
           json_extract_string(value, '$."receiver_name"') AS receiver_name,
           json_extract_string(value, '$."receiver_country"') AS receiver_country,
           json_extract_string(value, '$."receiver_state"') AS receiver_state,
           json_extract_string(value, '$."receiver_city"') AS receiver_city,
           json_extract_string(value, '$."receiver_district"') AS receiver_district,
           json_extract_string(value, '$."receiver_town"') AS receiver_town,
           json_extract_string(value, '$."receiver_address"') AS receiver_address,
           json_extract_string(value, '$."receiver_mobile"') AS receiver_mobile,
           json_extract_string(value, '$."trade_source"') AS trade_source,
           json_extract_string(value, '$."delivery_type"') AS delivery_type,
           json_extract_string(value, '$."consign_time"') AS consign_time,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."orders_num"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."orders_num"') AS BIGINT) END AS orders_num,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."is_presale"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."is_presale"') AS BIGINT) END AS is_presale,
           json_extract_string(value, '$."presale_status"') AS presale_status,
           json_extract_string(value, '$."first_fee_paytime"') AS first_fee_paytime,
           json_extract_string(value, '$."last_fee_paytime"') AS last_fee_paytime,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."first_paid_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."first_paid_fee"') AS DOUBLE) END AS first_paid_fee,
           json_extract_string(value, '$."tenant"') AS tenant,
           json_extract_string(value, '$."tidb_modified"') AS tidb_modified,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."step_paid_fee"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."step_paid_fee"') AS DOUBLE) END AS step_paid_fee,
           json_extract_string(value, '$."seller_flag"') AS seller_flag,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."is_used_store_card"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."is_used_store_card"') AS BIGINT) END AS is_used_store_card,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."store_card_used"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."store_card_used"') AS DOUBLE) END AS store_card_used,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."store_card_basic_used"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."store_card_basic_used"') AS DOUBLE) END AS store_card_basic_used,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."store_card_expand_used"'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(json_extract_string(value, '$."store_card_expand_used"') AS DOUBLE) END AS store_card_expand_used,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."order_promotion_num"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."order_promotion_num"') AS BIGINT) END AS order_promotion_num,
           CASE WHEN regexp_full_match(json_extract_string(value, '$."item_promotion_num"'), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(json_extract_string(value, '$."item_promotion_num"') AS BIGINT) END AS item_promotion_num,
           json_extract_string(value, '$."buyer_remark"') AS buyer_remark,
           json_extract_string(value, '$."seller_remark"') AS seller_remark,
           json_extract_string(value, '$."trade_business_type"') AS trade_business_type,
           strftime(try_strptime(json_extract_string(value, '$.created'), '%Y-%m-%d %H:%M:%S'),
                    '%Y-%m') AS part
    FROM msgs
)
SELECT de_duplication_key, uni_order_id, data_from, partner, plat_code, order_id, uni_shop_id, uni_id, guide_id, shop_id, plat_account, total_fee, item_discount_fee, trade_discount_fee, adjust_fee, post_fee, discount_rate, payment_no_postfee, payment, pay_time, product_num, order_status, is_refund, refund_fee, insert_time, created, endtime, modified, trade_type, receiver_name, receiver_country, receiver_state, receiver_city, receiver_district, receiver_town, receiver_address, receiver_mobile, trade_source, delivery_type, consign_time, orders_num, is_presale, presale_status, first_fee_paytime, last_fee_paytime, first_paid_fee, tenant, tidb_modified, step_paid_fee, seller_flag, is_used_store_card, store_card_used, store_card_basic_used, store_card_expand_used, order_promotion_num, item_promotion_num, buyer_remark, seller_remark, trade_business_type, part
FROM decoded
WHERE part IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY part, de_duplication_key
    ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC, message_id DESC) = 1
