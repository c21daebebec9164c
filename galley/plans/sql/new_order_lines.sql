-- bases: demand pricing orders reconcile
SELECT service_date, order_ref, pos, flight_no, product_id, qty FROM changes WHERE is_new
