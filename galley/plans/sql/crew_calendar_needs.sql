-- bases: demand pricing
SELECT service_date, bool_or(requires_calendar) AS needs_calendar, count(*) FILTER (WHERE requires_calendar) AS crew_lines, CAST(coalesce(sum(qty) FILTER (WHERE requires_calendar), 0) AS DECIMAL(38,4)) AS crew_meals FROM lines GROUP BY service_date
