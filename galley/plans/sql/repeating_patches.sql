-- bases: demand pricing orders reconcile
SELECT a.service_date, a.order_ref, a.n_new, (SELECT list(DISTINCT c.flight_no ORDER BY c.flight_no) FROM changes c WHERE c.service_date = a.service_date AND c.is_new) AS flights FROM actions a WHERE a.action = 'patch' AND a.n_qty_changed = 0 AND a.n_lacks_calendar = 0
