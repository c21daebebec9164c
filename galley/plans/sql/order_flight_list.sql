-- bases: demand pricing
SELECT service_date, order_ref, string_agg(flight_no, ', ' ORDER BY pos) AS flights, CAST(count(*) AS INTEGER) AS n_flights FROM (SELECT service_date, order_ref, flight_no, min(pos) AS pos FROM lines GROUP BY ALL) GROUP BY service_date, order_ref
