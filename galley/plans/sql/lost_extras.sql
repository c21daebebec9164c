WITH latest AS (SELECT flight_id, max(meal_booking_id) AS meal_booking_id FROM meal_booking GROUP BY 1) SELECT e.extra_order_id, e.flight_id, e.meal_type_id, e.number_of_extra FROM extra_order e WHERE e.number_of_extra > 0 AND e.flight_id IN (SELECT flight_id FROM flight) AND NOT EXISTS (SELECT 1 FROM latest l JOIN booking_line bl ON bl.meal_booking_id = l.meal_booking_id WHERE l.flight_id = e.flight_id AND bl.meal_type_id = e.meal_type_id AND bl.order_type = 1)
