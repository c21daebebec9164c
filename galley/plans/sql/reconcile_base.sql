-- Shared CTEs: line matching, change flags and actions.
, desired_active AS (
    SELECT l.*, k.calendar_resource_id AS res_id
    FROM lines l JOIN lookup k ON k.service_date = l.service_date
    WHERE k.active
), match_ranked AS (
    SELECT d.service_date, d.pos, e.line_pos, e.line_id, e.qty AS mq, e.unit_sales_price AS ms,
           e.unit_cost_price AS mc, e.discount_per AS md,
           row_number() OVER (PARTITION BY d.service_date, d.pos ORDER BY e.line_pos) AS rn
    FROM desired_active d JOIN existing e
      ON e.service_date = d.service_date AND e.product_id = d.product_id
     AND e.line_text IS NOT NULL AND starts_with(upper(e.line_text), upper(d.flight_no))
), match1 AS (
    SELECT * FROM match_ranked WHERE rn = 1
), changes AS (
    SELECT d.service_date, d.pos, d.order_ref, d.flight_no, d.product_id, d.qty, m.line_id,
           m.line_pos AS matched_line_pos,
           coalesce(m.ms, d.unit_sales_price) AS unit_sales_price,
           coalesce(m.mc, d.unit_cost_price) AS unit_cost_price,
           m.md AS discount_per,
           m.line_pos IS NULL AS is_new,
           coalesce(m.line_pos IS NOT NULL AND m.mq IS NOT NULL AND m.mq <> d.qty, false) AS qty_changed,
           coalesce(m.line_pos IS NOT NULL AND d.requires_calendar AND d.res_id IS NULL, false) AS lacks_calendar,
           d.unit_sales_price AS list_price, m.ms AS match_sales, d.line_text, d.calendar_text
    FROM desired_active d LEFT JOIN match1 m ON m.service_date = d.service_date AND m.pos = d.pos
), day_flags AS (
    SELECT service_date, count(*) FILTER (WHERE is_new) AS n_new,
           count(*) FILTER (WHERE qty_changed) AS n_qty_changed,
           count(*) FILTER (WHERE lacks_calendar) AS n_lacks_calendar
    FROM changes GROUP BY service_date
), actions AS (
    SELECT l.service_date, l.order_ref, l.order_date,
           CASE WHEN NOT coalesce(k.active, false) THEN 'create'
                WHEN coalesce(f.n_new + f.n_qty_changed + f.n_lacks_calendar, 0) > 0 THEN 'patch'
                ELSE 'noop' END AS action,
           k.order_id, l.n_lines,
           CASE WHEN k.active THEN coalesce(f.n_new, 0) ELSE 0 END AS n_new,
           CASE WHEN k.active THEN coalesce(f.n_qty_changed, 0) ELSE 0 END AS n_qty_changed,
           CASE WHEN k.active THEN coalesce(f.n_lacks_calendar, 0) ELSE 0 END AS n_lacks_calendar
    FROM (SELECT service_date, order_ref, order_date, count(*) AS n_lines FROM lines GROUP BY ALL) l
    LEFT JOIN lookup k ON k.service_date = l.service_date
    LEFT JOIN day_flags f ON f.service_date = l.service_date
)
