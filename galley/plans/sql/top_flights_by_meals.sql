-- bases: demand
SELECT service_date, CAST(rank AS INTEGER) AS rank, flight_no, total_meals FROM (SELECT service_date, flight_no, CAST(sum(quantity) AS BIGINT) AS total_meals, row_number() OVER (PARTITION BY service_date ORDER BY sum(quantity) DESC, flight_no) AS rank FROM demand GROUP BY service_date, flight_no) WHERE rank <= 10
