-- uses: taxi_movements_build
SELECT coalesce(movement_type, 'none') AS movement_type, count(*) AS n_tracks, count(DISTINCT f_id) AS n_callsigns,
    count(t_taxi) AS n_timed
FROM taxi_movements_build
GROUP BY ALL
