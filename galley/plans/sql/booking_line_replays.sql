SELECT line_id, count(*) AS copies, count(DISTINCT (meal_booking_id, meal_type_id, order_type, quantity, note, changed_at)) = 1 AS identical FROM booking_line GROUP BY line_id HAVING count(*) > 1
