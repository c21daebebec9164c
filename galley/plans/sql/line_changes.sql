-- bases: demand pricing orders reconcile
SELECT service_date, pos, order_ref, flight_no, product_id, qty, line_id, matched_line_pos, unit_sales_price, unit_cost_price, discount_per, is_new, qty_changed, lacks_calendar FROM changes
