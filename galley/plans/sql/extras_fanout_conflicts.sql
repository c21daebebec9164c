SELECT flight_id, meal_type_id, count(*) AS entries, list(number_of_extra ORDER BY number_of_extra NULLS FIRST) AS values, count(DISTINCT number_of_extra) > 1 AS differing FROM extra_order GROUP BY 1, 2 HAVING count(*) >= 2
