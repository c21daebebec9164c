-- bases: demand pricing orders reconcile
, held AS (
    SELECT CAST(json_extract_string(o, '$.id') AS BIGINT) AS order_id, arg_min(o, page_no * 1000000 + result_pos) AS o
    FROM order_results WHERE json_extract_string(o, '$.id') IS NOT NULL GROUP BY 1
), held_lines AS (
    SELECT h.order_id, json_extract_string(h.o, '$.ref') AS order_ref, CAST(e.pos AS INTEGER) AS line_pos, e.x,
           CAST(json_extract_string(e.x, '$.id') AS BIGINT) AS line_id
    FROM held h, LATERAL (SELECT unnest(json_extract(h.o, '$.lines[*]')) AS x,
                                 generate_subscripts(json_extract(h.o, '$.lines[*]'), 1) AS pos) e
), named AS (
    SELECT a.order_id, c.*, row_number() OVER (PARTITION BY a.order_id, c.line_id
                                               ORDER BY c.service_date DESC, c.pos DESC) AS newest
    FROM changes c JOIN actions a ON a.service_date = c.service_date AND a.action = 'patch'
    WHERE c.line_id IS NOT NULL
)
SELECT h.order_id, CAST(NULL AS DATE) AS created_for, h.order_ref, h.line_pos, h.line_id,
       CASE WHEN n.pos IS NULL THEN CAST(json_extract_string(h.x, '$.product_id') AS BIGINT) ELSE n.product_id END AS product_id,
       CASE WHEN n.pos IS NULL THEN json_extract_string(h.x, '$.line_text') ELSE n.line_text END AS line_text,
       CASE WHEN n.pos IS NULL THEN json_extract_string(h.x, '$.qty')
            ELSE CAST(CAST(n.qty AS DECIMAL(38,2)) AS VARCHAR) END AS qty,
       CASE WHEN n.pos IS NULL THEN json_extract_string(h.x, '$.unit_sales_price')
            ELSE CAST(CAST(n.unit_sales_price AS DECIMAL(38,2)) AS VARCHAR) END AS unit_sales_price,
       CASE WHEN n.pos IS NULL THEN json_extract_string(h.x, '$.unit_cost_price')
            ELSE CAST(CAST(n.unit_cost_price AS DECIMAL(38,2)) AS VARCHAR) END AS unit_cost_price,
       CASE WHEN n.pos IS NULL THEN CAST(json_extract_string(h.x, '$.discount_per') AS DECIMAL(18,4))
            ELSE n.discount_per END AS discount_per
FROM held_lines h LEFT JOIN named n ON n.order_id = h.order_id AND n.line_id = h.line_id AND n.newest = 1
UNION ALL
SELECT NULL, l.service_date, l.order_ref, l.pos, NULL, l.product_id, l.line_text,
       CAST(CAST(l.qty AS DECIMAL(38,2)) AS VARCHAR), CAST(CAST(l.unit_sales_price AS DECIMAL(38,2)) AS VARCHAR),
       CAST(CAST(l.unit_cost_price AS DECIMAL(38,2)) AS VARCHAR), NULL
FROM lines l JOIN actions a ON a.service_date = l.service_date AND a.action = 'create'
