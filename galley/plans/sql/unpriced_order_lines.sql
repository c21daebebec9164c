-- bases: demand pricing
SELECT service_date, pos, flight_no, product_id, qty FROM lines l WHERE product_id NOT IN (SELECT product_id FROM prices)
