-- bases: demand pricing orders
SELECT service_date, line_pos, field, raw FROM (SELECT service_date, line_pos, 'qty' AS field, qty_text AS raw, qty IS NULL AS bad FROM existing UNION ALL SELECT service_date, line_pos, 'unit_sales_price', sales_text, unit_sales_price IS NULL FROM existing UNION ALL SELECT service_date, line_pos, 'unit_cost_price', cost_text, unit_cost_price IS NULL FROM existing UNION ALL SELECT service_date, line_pos, 'line_text', line_text, line_text IS NULL FROM existing) WHERE bad
