WITH l AS (SELECT flight_id, max(meal_booking_id) AS meal_booking_id, arg_max(booked_at, meal_booking_id) AS booked_at FROM meal_booking GROUP BY 1) SELECT l.flight_id, l.meal_booking_id, l.booked_at, CAST(f.flight_date AS DATE) AS service_date, CAST(CAST(f.flight_date AS DATE) - CAST(l.booked_at AS DATE) AS INTEGER) AS lead_days FROM l JOIN flight f ON f.flight_id = l.flight_id WHERE f.flight_date IS NOT NULL AND l.booked_at >= CAST(CAST(f.flight_date AS DATE) - INTERVAL 4 DAY AS TIMESTAMP)
