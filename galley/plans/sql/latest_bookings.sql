SELECT flight_id, max(meal_booking_id) AS meal_booking_id,
       arg_max(booked_at, meal_booking_id) AS booked_at, count(*) AS versions
FROM meal_booking GROUP BY flight_id
