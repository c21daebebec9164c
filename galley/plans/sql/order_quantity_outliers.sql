-- bases: demand pricing
, usual AS (
    SELECT product_id, CAST(median(qty) AS DECIMAL(18,4)) AS usual_qty FROM lines GROUP BY product_id
)
SELECT service_date, pos, order_ref, flight_no, l.product_id, qty, usual_qty, CAST(qty * unit_sales_price AS DECIMAL(38,8)) AS value
FROM lines l JOIN usual u ON u.product_id = l.product_id
WHERE qty > 10 * usual_qty
