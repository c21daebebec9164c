SELECT bl.meal_type_id, count(DISTINCT mb.flight_id) AS flights, count(*) AS lines
FROM booking_line bl JOIN meal_booking mb ON mb.meal_booking_id = bl.meal_booking_id
GROUP BY bl.meal_type_id
