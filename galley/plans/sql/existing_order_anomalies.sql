-- bases: demand pricing orders
SELECT r.request_ref,
       count(o.ref) FILTER (WHERE o.ref = r.request_ref) AS exact_matches,
       count(o.ref) FILTER (WHERE o.ref = r.request_ref
                            AND coalesce(CAST(json_extract_string(o.o, '$.deleted') AS BOOLEAN), false)) AS deleted_matches,
       arg_min(coalesce(CAST(json_extract_string(o.o, '$.deleted') AS BOOLEAN), false), o.page_no * 1000000 + o.result_pos)
           FILTER (WHERE o.ref = r.request_ref) AS first_is_deleted,
       coalesce(
           arg_min(coalesce(CAST(json_extract_string(o.o, '$.deleted') AS BOOLEAN), false), o.page_no * 1000000 + o.result_pos)
               FILTER (WHERE o.ref = r.request_ref)
           AND max(o.page_no * 1000000 + o.result_pos)
                   FILTER (WHERE o.ref = r.request_ref
                           AND NOT coalesce(CAST(json_extract_string(o.o, '$.deleted') AS BOOLEAN), false))
               > min(o.page_no * 1000000 + o.result_pos) FILTER (WHERE o.ref = r.request_ref),
           false) AS hidden_active,
       count(o.ref) FILTER (WHERE starts_with(o.ref, r.request_ref) AND o.ref <> r.request_ref) AS near_refs
FROM (SELECT DISTINCT request_ref FROM order_pages) r
LEFT JOIN order_results o ON o.request_ref = r.request_ref
GROUP BY r.request_ref
