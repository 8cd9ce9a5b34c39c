-- uses: first_reports
SELECT a.t, a.f_id, b.f_id AS nearest_f_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_m
FROM first_reports a JOIN first_reports b ON a.t = b.t AND a.f_id != b.f_id
WHERE distance_m < 150
QUALIFY row_number() OVER (PARTITION BY a.t, a.f_id ORDER BY distance_m, b.f_id) = 1
