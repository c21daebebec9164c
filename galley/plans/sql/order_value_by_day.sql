-- bases: demand pricing
SELECT service_date, order_ref, count(*) AS lines, CAST(sum(qty) AS DECIMAL(38,4)) AS meals, CAST(sum(qty * unit_sales_price) AS DECIMAL(38,8)) AS value FROM lines GROUP BY service_date, order_ref
