-- bases: demand pricing
SELECT strftime(service_date, '%G-W%V') AS iso_week, product_id, CAST(sum(qty) AS DECIMAL(38,4)) AS qty,
       count(*) AS lines, CAST(sum(qty * unit_sales_price) AS DECIMAL(38,8)) AS value
FROM lines GROUP BY ALL
