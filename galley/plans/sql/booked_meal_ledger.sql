-- bases: demand pricing
, competing AS (
    SELECT bl.line_id, d.delivery_code, d.departure_date,
           CASE WHEN d.category = 'Sola' THEN d.quantity + d.number_of_extra ELSE d.quantity END AS wanted,
           row_number() OVER (PARTITION BY d.service_date, d.flight_no, d.delivery_code, d.category
                              ORDER BY d.order_type NULLS FIRST, d.flight_id, d.meal_type_id, d.quantity DESC NULLS LAST,
                                       d.number_of_extra DESC, bl.line_id) AS place
    FROM enriched d JOIN (SELECT DISTINCT line_id, meal_booking_id, meal_type_id, order_type, quantity FROM booking_line) bl
      ON bl.meal_booking_id = d.meal_booking_id AND bl.meal_type_id = d.meal_type_id
     AND bl.order_type IS NOT DISTINCT FROM d.order_type AND bl.quantity IS NOT DISTINCT FROM d.quantity
), fates AS (
    SELECT line_id,
           CASE WHEN min(place) > 1 THEN 'dropped'
                WHEN bool_or(place = 1 AND (departure_date IS NULL OR wanted <= 0
                     OR NOT regexp_matches(coalesce(delivery_code, ''), '[^\t\n\x0B\f\r\x{85}\p{Z}]'))) THEN 'rejected'
                WHEN any_value(delivery_code) NOT IN (SELECT CAST(product_id AS VARCHAR) FROM products) THEN 'no_product'
                ELSE 'ordered' END AS fate
    FROM competing GROUP BY line_id
)
SELECT CAST(f.flight_date AS DATE) AS service_date, coalesce(fate, 'unlinked') AS fate, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS meals
FROM (SELECT DISTINCT line_id, meal_booking_id, quantity FROM booking_line WHERE quantity > 0) b
JOIN latest l ON l.meal_booking_id = b.meal_booking_id
LEFT JOIN flight f ON f.flight_id = l.flight_id
LEFT JOIN fates ON fates.line_id = b.line_id
GROUP BY ALL
