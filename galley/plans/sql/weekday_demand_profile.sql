-- bases: demand
SELECT CAST(isodow(service_date) AS INTEGER) AS weekday, delivery_code, count(*) AS days, avg(meals) AS avg_meals, CAST(max(meals) AS BIGINT) AS max_meals FROM (SELECT service_date, delivery_code, sum(quantity) AS meals FROM demand GROUP BY ALL) GROUP BY ALL
