-- bases: demand pricing
SELECT mt.meal_type_id, mt.meal_delivery_code AS delivery_code,
       CASE WHEN NOT regexp_matches(coalesce(mt.meal_delivery_code, ''), '[^\t\n\x0B\f\r\x{85}\p{Z}]') THEN 'blank'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN (SELECT count(*) FROM meal_type o WHERE o.meal_delivery_code = mt.meal_delivery_code) > 1 THEN 'shared'
            ELSE 'ok' END AS status,
       CASE WHEN regexp_matches(coalesce(mt.meal_delivery_code, ''), '[^\t\n\x0B\f\r\x{85}\p{Z}]') THEN p.product_id END AS product_id,
       (SELECT count(*) FROM booking_line bl WHERE bl.meal_type_id = mt.meal_type_id) AS booking_lines
FROM meal_type mt LEFT JOIN products p ON CAST(p.product_id AS VARCHAR) = mt.meal_delivery_code
