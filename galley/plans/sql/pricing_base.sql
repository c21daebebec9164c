-- Shared CTEs: catalogue, rollup, order keys and the priced order lines of every day.
, catalogue AS (
    SELECT p.page_no, CAST(e.pos AS INTEGER) AS item_pos,
           CAST(json_extract_string(e.item, '$.id') AS BIGINT) AS product_id,
           json_extract_string(e.item, '$.name') AS name
    FROM product_pages p,
         LATERAL (SELECT unnest(json_extract(p.body, '$.results[*]')) AS item,
                         generate_subscripts(json_extract(p.body, '$.results[*]'), 1) AS pos) e
), catalogue_flagged AS (
    SELECT *, CASE WHEN product_id IS NOT NULL THEN
                 row_number() OVER (PARTITION BY product_id ORDER BY page_no, item_pos) = 1 END AS first_occurrence
    FROM catalogue
), products AS (
    SELECT product_id, name FROM catalogue_flagged WHERE first_occurrence
), rollup_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service_date, flight_no, delivery_code
                                 ORDER BY departure_date, category DESC, meal_name) AS rn,
           sum(quantity) OVER (PARTITION BY service_date, flight_no, delivery_code) AS total
    FROM demand
), rollup AS (
    SELECT service_date, flight_no, delivery_code, CAST(total AS BIGINT) AS quantity,
           departure_date AS first_departure_date, category AS first_category, meal_name AS first_meal_name
    FROM rollup_ranked WHERE rn = 1
), order_keys AS (
    SELECT service_date, min(departure_date) AS order_date,
           'MealOrder_' || strftime(min(departure_date), '%Y%m%d') AS order_ref
    FROM demand GROUP BY service_date
), matched AS (
    SELECT r.*, c.product_id, c.name
    FROM rollup r JOIN products c ON CAST(c.product_id AS VARCHAR) = r.delivery_code
), unmatched AS (
    SELECT r.* FROM rollup r
    WHERE NOT EXISTS (SELECT 1 FROM products c WHERE CAST(c.product_id AS VARCHAR) = r.delivery_code)
), lines AS (
    SELECT m.service_date, k.order_date, k.order_ref,
           CAST(row_number() OVER (PARTITION BY m.service_date
                ORDER BY first_departure_date, flight_no, first_category DESC, first_meal_name, delivery_code) AS INTEGER) AS pos,
           CAST(NULL AS BIGINT) AS line_id, m.flight_no, m.product_id,
           CAST(m.quantity AS DECIMAL(18,4)) AS qty,
           m.flight_no || ' - ' || coalesce(m.name, '') || ' (flogmatur)' AS line_text,
           m.flight_no || ' - Product - ' || coalesce(m.name, '') || ', Quantity - ' || CAST(m.quantity AS VARCHAR) AS calendar_text,
           CAST(coalesce(p.unit_sales_price, 0) AS DECIMAL(18,4)) AS unit_sales_price,
           CAST(0 AS DECIMAL(18,4)) AS unit_cost_price,
           CAST(NULL AS DECIMAL(18,4)) AS discount_per,
           m.delivery_code = '318058' AS requires_calendar,
           CAST(NULL AS BIGINT) AS calendar_resource_id
    FROM matched m JOIN order_keys k ON k.service_date = m.service_date
    LEFT JOIN prices p ON p.product_id = m.product_id
    WHERE m.quantity > 0
)
