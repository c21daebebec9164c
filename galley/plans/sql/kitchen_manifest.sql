-- bases: demand
SELECT service_date, flight_no, list({'departure_date': departure_date, 'category': category, 'meal_name': meal_name, 'delivery_code': delivery_code, 'quantity': quantity} ORDER BY departure_date, category DESC, meal_name, delivery_code, quantity) AS meals, CAST(sum(quantity) AS BIGINT) AS total_meals FROM demand GROUP BY service_date, flight_no
