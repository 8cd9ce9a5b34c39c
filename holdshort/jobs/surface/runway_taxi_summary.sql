-- uses: taxi_movements_build
SELECT movement_type, rwy, count(*) AS n_tracks,
    count(*) FILTER (s_missed_rwy = 0 AND s_missed_red_zone = 0) AS n_complete,
    min(t_taxi) AS min_t_taxi, max(t_taxi) AS max_t_taxi, avg(t_taxi) AS mean_t_taxi, median(t_taxi) AS median_t_taxi
FROM taxi_movements_build
WHERE movement_type IN ('arr', 'dep')
GROUP BY ALL
