-- bases: demand
SELECT service_date, CAST(sum(quantity) AS BIGINT) AS meals, count(*) AS demand_rows, count(DISTINCT flight_no) AS flights FROM demand GROUP BY service_date
