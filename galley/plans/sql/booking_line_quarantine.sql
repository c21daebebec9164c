SELECT line_id, meal_booking_id, reason FROM (SELECT DISTINCT ON (line_id) line_id, meal_booking_id, CASE WHEN meal_booking_id NOT IN (SELECT meal_booking_id FROM meal_booking) THEN 'unknown_booking' WHEN meal_type_id NOT IN (SELECT meal_type_id FROM meal_type) THEN 'unknown_meal_type' WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity < 0 THEN 'negative_quantity' WHEN order_type IS NULL THEN 'null_order_type' END AS reason FROM booking_line) WHERE reason IS NOT NULL
