-- bases: demand
SELECT service_date, delivery_code, CAST(sum(quantity) AS BIGINT) AS meals, count(DISTINCT flight_no) AS flights, list(DISTINCT meal_name ORDER BY meal_name) AS meal_names FROM demand GROUP BY service_date, delivery_code
