-- uses: tagged_reports, zone_files_load
WITH instants AS (
    SELECT zone_name, t, count(*) AS targets
    FROM (SELECT *, unnest(if(polygons = [], [NULL], polygons)) AS zone_name FROM tagged_reports)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT zone_name, NULL, 0 FROM zone_files_load
)
SELECT zone_name, sum(targets)::BIGINT AS n_reports, count(t) AS seconds_occupied, max(targets) AS peak_targets
FROM instants
GROUP BY zone_name
