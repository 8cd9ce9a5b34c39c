-- uses: taxi_movements_build, flights_identify
SELECT movement_type, rwy, count(DISTINCT f_id_sep) AS n_tracks, count(*) FILTER (flt_sep_id IS NULL) AS n_unlogged
FROM taxi_movements_build
LEFT JOIN flights_identify ON acid = f_id AND track_start >= flt_sep_first AND track_start < flt_sep_last
WHERE movement_type IN ('arr', 'dep')
GROUP BY ALL
