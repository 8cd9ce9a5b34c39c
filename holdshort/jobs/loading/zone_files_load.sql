-- The vertices of every usable ring in the zone files.
WITH entries AS (
    SELECT file_name, e.key AS zone_name, e.value
    FROM zone_files, json_each(CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END) e
    QUALIFY row_number() OVER (PARTITION BY e.key ORDER BY file_name DESC, e.id DESC) = 1
), rings AS (
    SELECT file_name, zone_name, generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) -> '$[*]' AS points
    FROM (SELECT *, if(len(value -> '$[*][*][*]') > 0, value -> '$[*]', [value]) AS rings FROM entries)
), usable AS (
    SELECT * FROM rings
    WHERE len(points) >= 3
        AND list_bool_and([regexp_full_match(p::VARCHAR, '\[[-0-9][-+.eE0-9]*,[-0-9][-+.eE0-9]*\]') FOR p IN points])
)
SELECT zone_name, ring_no::INT AS ring_no, (generate_subscripts(points, 1) - 1)::INT AS vertex_no,
    (unnest(points) ->> 0)::DOUBLE AS x, (unnest(points) ->> 1)::DOUBLE AS y, file_name
FROM usable
