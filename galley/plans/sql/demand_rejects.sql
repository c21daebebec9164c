-- bases: demand
SELECT service_date, flight_no, departure_date, category, meal_name, delivery_code, quantity, reason
FROM checked WHERE reason IS NOT NULL
