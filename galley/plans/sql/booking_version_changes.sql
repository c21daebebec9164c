WITH m AS (SELECT meal_booking_id, sum(quantity) AS meals FROM booking_line GROUP BY 1), v AS (SELECT b.flight_id, b.meal_booking_id, CAST(row_number() OVER (PARTITION BY b.flight_id ORDER BY b.meal_booking_id) AS INTEGER) AS version, CAST(coalesce(m.meals, 0) AS BIGINT) AS booked_meals FROM meal_booking b LEFT JOIN m USING (meal_booking_id)) SELECT flight_id, meal_booking_id, version, booked_meals, lag(booked_meals) OVER (PARTITION BY flight_id ORDER BY meal_booking_id) AS previous_meals, booked_meals - lag(booked_meals) OVER (PARTITION BY flight_id ORDER BY meal_booking_id) AS change FROM v
