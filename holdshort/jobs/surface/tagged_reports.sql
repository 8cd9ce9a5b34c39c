-- Reports with their zones and holding areas as lists, by testing every edge of every ring.
-- uses: first_reports, zone_files_load
WITH edges AS (
    SELECT zone_name, ring_no, x AS x1, y AS y1,
        coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2, coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
    FROM zone_files_load
    WINDOW ring AS (PARTITION BY zone_name, ring_no ORDER BY vertex_no)
), hits AS (
    SELECT x, y, zone_name
    FROM (SELECT DISTINCT x, y FROM first_reports) JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY x, y, zone_name, ring_no
    HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
), located AS (
    SELECT t, f_id, x, y, gs, coalesce(zones, []) AS zones
    FROM first_reports LEFT JOIN (SELECT x, y, list(zone_name) AS zones FROM hits GROUP BY ALL) USING (x, y)
)
SELECT t, f_id, x, y, list_distinct(zones) AS polygons,
    list_sort(list_distinct(if(gs >= 205, zones || ['air'], zones))) AS tags,
    list_sort(list_distinct([split_part(z, '_threshold', 1) FOR z IN zones IF gs <= 15 AND contains(z, '_threshold')]))
        AS holding
FROM located
