-- uses: map_vertices
SELECT a.shape_id, a.vertex_no AS segment_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, a.layer, a.shape_type
FROM map_vertices a JOIN map_vertices b ON a.shape_id = b.shape_id AND a.vertex_no + 1 = b.vertex_no
WHERE a.shape_type IN ('LINE', 'LWPOLYLINE')
