SELECT 'meal_booking.flight_id' AS reference, count(*) AS rows, count(DISTINCT flight_id) AS distinct_values FROM meal_booking WHERE flight_id NOT IN (SELECT flight_id FROM flight) UNION ALL SELECT 'flight.flight_nr_id', count(*), count(DISTINCT flight_nr_id) FROM flight WHERE flight_nr_id NOT IN (SELECT flight_nr_id FROM flight_nr) UNION ALL SELECT 'flight.departure_id', count(*), count(DISTINCT departure_id) FROM flight WHERE departure_id NOT IN (SELECT departure_id FROM departure) UNION ALL SELECT 'booking_line.meal_booking_id', count(*), count(DISTINCT meal_booking_id) FROM booking_line WHERE meal_booking_id NOT IN (SELECT meal_booking_id FROM meal_booking) UNION ALL SELECT 'booking_line.meal_type_id', count(*), count(DISTINCT meal_type_id) FROM booking_line WHERE meal_type_id NOT IN (SELECT meal_type_id FROM meal_type) UNION ALL SELECT 'extra_order.flight_id', count(*), count(DISTINCT flight_id) FROM extra_order WHERE flight_id NOT IN (SELECT flight_id FROM flight) UNION ALL SELECT 'extra_order.meal_type_id', count(*), count(DISTINCT meal_type_id) FROM extra_order WHERE meal_type_id NOT IN (SELECT meal_type_id FROM meal_type)
