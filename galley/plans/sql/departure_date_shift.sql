-- bases: demand
SELECT service_date, departure_date, count(*) AS demand_rows, CAST(sum(quantity) AS BIGINT) AS meals FROM demand WHERE departure_date <> service_date GROUP BY ALL
