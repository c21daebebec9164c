WITH n AS (SELECT meal_booking_id, count(*) AS c FROM booking_line GROUP BY 1), b AS (SELECT mb.flight_id, mb.meal_booking_id, coalesce(n.c, 0) AS c, max(mb.meal_booking_id) OVER (PARTITION BY mb.flight_id) AS latest, count(*) OVER (PARTITION BY mb.flight_id) AS versions FROM meal_booking mb LEFT JOIN n USING (meal_booking_id)) SELECT flight_id, latest AS latest_booking_id, count(*) - 1 AS superseded_versions, CAST(sum(CASE WHEN meal_booking_id <> latest THEN c ELSE 0 END) AS BIGINT) AS superseded_lines, CAST(sum(CASE WHEN meal_booking_id = latest THEN c ELSE 0 END) AS BIGINT) AS latest_lines FROM b WHERE versions >= 2 GROUP BY flight_id, latest
