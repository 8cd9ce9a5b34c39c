-- Every point of the airfield drawing.
SELECT shape_id, layer, shape_type, (generate_subscripts(points, 1) - 1)::INT AS vertex_no,
    unnest(points).x AS x, unnest(points).y AS y
FROM map_shapes
