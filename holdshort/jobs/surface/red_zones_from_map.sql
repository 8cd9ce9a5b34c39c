-- uses: map_vertices
WITH outlines AS (
    SELECT shape_id, printf('red_zone_%02d', row_number() OVER (ORDER BY shape_id) - 1) AS zone_name
    FROM map_shapes
    WHERE layer = 'red_lines' AND shape_type = 'LWPOLYLINE'
)
SELECT zone_name, shape_id, vertex_no,
    round_even((x::VARCHAR::DECIMAL(34, 20) * 1000)::DOUBLE, 0) / 1000 AS x,
    round_even((y::VARCHAR::DECIMAL(34, 20) * 1000)::DOUBLE, 0) / 1000 AS y
FROM outlines JOIN map_vertices USING (shape_id)
