-- bases: demand
SELECT service_date, category, CAST(sum(quantity) AS BIGINT) AS meals, count(*) AS demand_rows, CAST(sum(quantity) AS DOUBLE) / sum(sum(quantity)) OVER (PARTITION BY service_date) AS share FROM demand GROUP BY service_date, category
