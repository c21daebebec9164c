-- Shared CTEs: validated category demand over all service days, with a reject reason.
WITH latest AS (
    SELECT flight_id, max(meal_booking_id) AS meal_booking_id
    FROM meal_booking GROUP BY flight_id
), flights AS (
    SELECT f.flight_id, CAST(f.flight_date AS DATE) AS service_date, d.flight_no,
           CAST(d.std AS DATE) AS departure_date
    FROM flight f JOIN departure d ON d.departure_id = f.departure_id
    WHERE f.flight_date IS NOT NULL
      AND f.flight_nr_id IN (SELECT flight_nr_id FROM flight_nr)
), enriched AS (
    SELECT fl.service_date, fl.flight_id, fl.flight_no, fl.departure_date, bl.meal_booking_id,
           bl.meal_type_id, mt.name AS meal_name, mt.meal_delivery_code AS delivery_code,
           bl.order_type,
           CASE bl.order_type WHEN 1 THEN 'Sola' WHEN 3 THEN 'Prepaid' WHEN 5 THEN 'Crew'
                ELSE 'Ekstra' END AS category,
           bl.quantity, coalesce(eo.number_of_extra, 0) AS number_of_extra
    FROM booking_line bl
    JOIN latest lb ON lb.meal_booking_id = bl.meal_booking_id
    JOIN flights fl ON fl.flight_id = lb.flight_id
    JOIN meal_type mt ON mt.meal_type_id = bl.meal_type_id
    LEFT JOIN extra_order eo ON eo.flight_id = fl.flight_id AND eo.meal_type_id = bl.meal_type_id
), dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY service_date, flight_no, delivery_code, category
            ORDER BY order_type ASC NULLS FIRST, flight_id, meal_type_id,
                     quantity DESC NULLS LAST, number_of_extra DESC) AS rn
        FROM enriched)
    WHERE rn = 1
), cat AS (
    SELECT service_date, flight_no, departure_date, category, meal_name, delivery_code,
           CAST(sum(CASE WHEN category = 'Sola' THEN quantity + number_of_extra ELSE quantity END) AS BIGINT) AS quantity,
           CAST(sum(quantity) AS BIGINT) AS raw_quantity,
           CAST(sum(number_of_extra) AS BIGINT) AS extras
    FROM dedup
    GROUP BY service_date, flight_no, departure_date, category, meal_name, delivery_code
    HAVING coalesce(sum(quantity) > 0, false) OR coalesce(sum(number_of_extra) > 0, false)
), checked AS (
    SELECT service_date, coalesce(flight_no, '') AS flight_no, departure_date, category,
           coalesce(meal_name, '') AS meal_name, coalesce(delivery_code, '') AS delivery_code, quantity,
           CASE WHEN departure_date IS NULL THEN 'null_date'
                WHEN quantity IS NULL THEN 'null_quantity'
                WHEN NOT regexp_matches(coalesce(delivery_code, ''), '[^\t\n\x0B\f\r\x{85}\p{Z}]') THEN 'blank_code'
                WHEN quantity <= 0 THEN 'non_positive_quantity' END AS reason
    FROM cat
), demand AS (
    SELECT service_date, flight_no, departure_date, category, meal_name, delivery_code, quantity
    FROM checked WHERE reason IS NULL
)
