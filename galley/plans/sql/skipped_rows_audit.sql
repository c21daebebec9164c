-- bases: demand pricing orders reconcile
SELECT service_date, stage, reason, count(*) AS rows FROM (SELECT service_date, 'demand' AS stage, coalesce(reason, 'accepted') AS reason FROM checked UNION ALL SELECT service_date, 'pricing', 'accepted' FROM lines UNION ALL SELECT service_date, 'pricing', 'no_product' FROM unmatched UNION ALL SELECT service_date, 'reconcile', 'new' FROM changes WHERE is_new UNION ALL SELECT service_date, 'reconcile', 'qty_changed' FROM changes WHERE qty_changed UNION ALL SELECT service_date, 'reconcile', 'lacks_calendar' FROM changes WHERE lacks_calendar UNION ALL SELECT service_date, 'reconcile', 'unchanged' FROM changes WHERE NOT (is_new OR qty_changed OR lacks_calendar)) GROUP BY ALL
