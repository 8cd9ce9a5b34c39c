-- uses: first_reports, map_vertices
WITH spots AS (
    SELECT DISTINCT x, y FROM first_reports
), gaps AS NOT MATERIALIZED (
    SELECT s.x, s.y, shape_id, vertex_no, (s.x - v.x) * (s.x - v.x) + (s.y - v.y) * (s.y - v.y) AS squared
    FROM spots s, map_vertices v
), closest AS (
    SELECT * FROM gaps SEMI JOIN (SELECT x, y, min(squared) AS squared FROM gaps GROUP BY ALL) USING (x, y, squared)
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY shape_id, vertex_no) = 1
)
SELECT t, f_id, shape_id, vertex_no, sqrt(squared) AS distance_m FROM first_reports JOIN closest USING (x, y)
