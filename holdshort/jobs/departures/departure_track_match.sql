-- uses: flight_tracks
SELECT flt_sep_id, t0_predict, final_trwy, count(*) OVER flight AS n_candidates, f_id_sep, t_taxi, rwy
FROM flight_tracks
WHERE t0_predict IS NOT NULL AND movement_type = 'dep' AND contains(string_split(rwy, '/'), final_trwy)
WINDOW flight AS (PARTITION BY flt_sep_id)
QUALIFY track_start = max(track_start) OVER flight
