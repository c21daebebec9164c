-- Shared CTEs: existing orders looked up in the landed order pages, and their lines.
, valid_order_pages AS (
    SELECT * FROM order_pages WHERE json_valid(body)
), order_results AS (
    SELECT p.page_no, p.request_ref, CAST(e.pos AS INTEGER) AS result_pos, e.o,
           json_extract_string(e.o, '$.ref') AS ref
    FROM valid_order_pages p,
         LATERAL (SELECT unnest(json_extract(p.body, '$.results[*]')) AS o,
                         generate_subscripts(json_extract(p.body, '$.results[*]'), 1) AS pos) e
), first_orders AS (
    SELECT ref, arg_min(o, page_no * 1000000 + result_pos) AS o
    FROM order_results WHERE ref IS NOT NULL GROUP BY ref
), lookup_full AS (
    SELECT k.service_date, k.order_ref, f.o,
           CAST(json_extract_string(f.o, '$.id') AS BIGINT) AS order_id,
           CASE WHEN f.o IS NOT NULL THEN coalesce(CAST(json_extract_string(f.o, '$.deleted') AS BOOLEAN), false) END AS deleted,
           f.o IS NOT NULL AND NOT coalesce(CAST(json_extract_string(f.o, '$.deleted') AS BOOLEAN), false) AS active,
           CASE WHEN regexp_matches(json_extract_string(f.o, '$.delivery_date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(json_extract_string(f.o, '$.delivery_date'), '%Y-%m-%d') AS DATE) END AS delivery_date,
           CAST(json_extract_string(f.o, '$.calendar_event_resources[0].id') AS BIGINT) AS calendar_resource_id,
           CAST(coalesce(json_array_length(json_extract(f.o, '$.lines')), 0) AS INTEGER) AS line_count
    FROM order_keys k LEFT JOIN first_orders f ON f.ref = k.order_ref
), lookup AS (
    SELECT service_date, order_ref, order_id, deleted, active, delivery_date, calendar_resource_id, line_count
    FROM lookup_full
), existing_raw AS (
    SELECT l.service_date, l.order_ref, CAST(e.pos AS INTEGER) AS line_pos,
           CAST(json_extract_string(e.x, '$.id') AS BIGINT) AS line_id,
           CAST(json_extract_string(e.x, '$.product_id') AS BIGINT) AS product_id,
           json_extract_string(e.x, '$.qty') AS qty_text,
           json_extract_string(e.x, '$.line_text') AS line_text,
           json_extract_string(e.x, '$.unit_sales_price') AS sales_text,
           json_extract_string(e.x, '$.unit_cost_price') AS cost_text,
           CAST(json_extract_string(e.x, '$.discount_per') AS DECIMAL(18,4)) AS discount_per
    FROM lookup_full l,
         LATERAL (SELECT unnest(json_extract(l.o, '$.lines[*]')) AS x,
                         generate_subscripts(json_extract(l.o, '$.lines[*]'), 1) AS pos) e
    WHERE l.active
), existing AS (
    SELECT service_date, order_ref, line_pos, line_id, product_id, qty_text,
           CASE WHEN regexp_matches(qty_text, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN TRY_CAST(round(CAST(trim(qty_text) AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END AS qty,
           line_text,
           CASE WHEN regexp_matches(sales_text, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN TRY_CAST(round(CAST(trim(sales_text) AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END AS unit_sales_price,
           CASE WHEN regexp_matches(cost_text, '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
                THEN TRY_CAST(round(CAST(trim(cost_text) AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) END AS unit_cost_price,
           discount_per, sales_text, cost_text
    FROM existing_raw
)
