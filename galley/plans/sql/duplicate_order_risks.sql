-- bases: demand pricing orders reconcile
, creates AS (
    SELECT service_date, order_ref FROM actions WHERE action = 'create'
), risks AS (
    SELECT service_date, order_ref,
           NOT EXISTS (SELECT 1 FROM order_pages p WHERE p.request_ref = c.order_ref AND json_valid(p.body)
                       AND json_type(p.body, '$.results') = 'ARRAY') AS lookup_failed,
           (SELECT arg_min(CAST(json_extract_string(r.o, '$.id') AS BIGINT), r.page_no * 1000000 + r.result_pos)
            FROM order_results r
            WHERE r.ref = c.order_ref AND NOT coalesce(CAST(json_extract_string(r.o, '$.deleted') AS BOOLEAN), false)) AS active_order_id,
           (SELECT min(e.service_date) FROM creates e
            WHERE e.order_ref = c.order_ref AND e.service_date < c.service_date) AS earlier_date
    FROM creates c
), day_values AS (
    SELECT service_date, CAST(sum(qty) AS DECIMAL(38,4)) AS meals, CAST(sum(qty * unit_sales_price) AS DECIMAL(38,8)) AS value
    FROM lines GROUP BY service_date
)
SELECT r.service_date, order_ref, lookup_failed, active_order_id, earlier_date, meals, value
FROM risks r JOIN day_values v ON v.service_date = r.service_date
WHERE lookup_failed OR active_order_id IS NOT NULL OR earlier_date IS NOT NULL
