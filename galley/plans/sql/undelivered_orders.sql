-- bases: demand pricing
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY received_at DESC, response_id DESC) AS newest,
           status BETWEEN 200 AND 299 AS accepted
    FROM responses
), failing AS (
    SELECT order_ref, coalesce(min(newest) FILTER (WHERE accepted) - 1, count(*)) AS failed_replies
    FROM ranked GROUP BY order_ref
), stakes AS (
    SELECT order_ref, list_sort(list(DISTINCT service_date)) AS service_dates, sum(qty) AS meals
    FROM lines GROUP BY order_ref
)
SELECT r.order_ref, r.method AS last_method, r.status AS last_status, r.received_at AS last_received_at,
       f.failed_replies, coalesce(s.service_dates, CAST([] AS DATE[])) AS service_dates, coalesce(s.meals, 0) AS meals
FROM ranked r JOIN failing f ON f.order_ref = r.order_ref LEFT JOIN stakes s ON s.order_ref = r.order_ref
WHERE r.newest = 1 AND NOT r.accepted
