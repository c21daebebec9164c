-- bases: demand pricing
SELECT service_date, flight_no, delivery_code, quantity FROM unmatched
