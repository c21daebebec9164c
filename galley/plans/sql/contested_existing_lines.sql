-- bases: demand pricing orders reconcile
SELECT c.service_date, c.matched_line_pos AS line_pos, e.line_id, count(*) AS claimants, list(c.pos ORDER BY c.pos) AS claimant_pos FROM changes c JOIN existing e ON e.service_date = c.service_date AND e.line_pos = c.matched_line_pos GROUP BY c.service_date, c.matched_line_pos, e.line_id HAVING count(*) >= 2
