-- bases: demand pricing orders reconcile
SELECT e.service_date, e.order_ref, e.line_pos, e.line_id, e.product_id, e.line_text, e.qty_text FROM existing e WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.service_date = e.service_date AND c.matched_line_pos = e.line_pos)
