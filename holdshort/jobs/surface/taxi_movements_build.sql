-- uses: track_sessions, zone_transitions, track_dwell_times
WITH ends AS (
    SELECT *, if(transition IN ('runway_out', 'red_zone_in'), 'arr', 'dep') AS direction
    FROM zone_transitions
    WINDOW kind AS (PARTITION BY f_id_sep, transition)
    QUALIFY t = if(direction = 'arr', min(t) OVER kind, max(t) OVER kind)
), pairs AS (
    SELECT f_id_sep, direction, least(r.t, z.t) AS t_taxi_start, greatest(r.t, z.t) AS t_taxi_end,
        abs(date_diff('second', r.t, z.t)) AS t_taxi, r.place AS rwy, z.place AS red_zone,
        r.s_missed AS s_missed_rwy, z.s_missed AS s_missed_red_zone
    FROM ends r JOIN ends z USING (f_id_sep, direction)
    WHERE r.transition LIKE 'runway%' AND z.transition LIKE 'red%' AND if(direction = 'arr', r.t < z.t, z.t < r.t)
), types AS (
    SELECT f_id_sep, if(count(*) = 2, 'double', min(direction)) AS direction FROM pairs GROUP BY ALL
), spent AS (
    SELECT f_id_sep, string_agg(label || '=' || dwell_seconds, ',' ORDER BY label) AS t_spent
    FROM track_dwell_times GROUP BY f_id_sep
)
SELECT f_id_sep, f_id, track_start, direction AS movement_type, pairs.* EXCLUDE (f_id_sep, direction), t_spent
FROM track_sessions
LEFT JOIN types USING (f_id_sep)
LEFT JOIN pairs USING (f_id_sep, direction)
LEFT JOIN spent USING (f_id_sep)
