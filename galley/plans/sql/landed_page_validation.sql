SELECT source, page_no, problem, body_length FROM (
    SELECT 'product_pages' AS source, page_no,
           CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results' END AS problem,
           CAST(length(body) AS INTEGER) AS body_length
    FROM product_pages
    UNION ALL
    SELECT 'order_pages', page_no,
           CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN json_type(body, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results' END,
           CAST(length(body) AS INTEGER)
    FROM order_pages)
WHERE problem IS NOT NULL
