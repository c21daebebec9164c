SELECT CAST(f.flight_date AS DATE) AS service_date, d.flight_no, count(DISTINCT f.flight_id) AS flights, list(DISTINCT f.flight_id ORDER BY f.flight_id) AS flight_ids FROM flight f JOIN departure d ON d.departure_id = f.departure_id WHERE f.flight_date IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT f.flight_id) >= 2
