-- uses: first_reports
WITH RECURSIVE slow AS (
    SELECT t, f_id, x, y FROM first_reports WHERE gs <= 15
), links AS (
    SELECT a.t, a.f_id, b.f_id AS other
    FROM slow a JOIN slow b ON a.t = b.t AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 150 * 150
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.t, r.f_id, l.other FROM reached r JOIN links l ON l.t = r.t AND l.f_id = r.other
)
SELECT *
FROM (SELECT t, f_id, min(other) AS group_f_id, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN (SELECT t, f_id, count(*) - 1 AS n_neighbours FROM links GROUP BY ALL) USING (t, f_id)
