-- uses: track_sessions, flight_log_clean
SELECT f_id_sep, track_start, f_id, t AS t_logged, date_diff('second', t, track_start) AS plan_age_seconds,
    sfplid, adep, dest, actype, trwy, depgnr
FROM track_sessions
LEFT JOIN flight_log_clean ON acid = f_id AND t <= track_start AND date_diff('second', t, track_start) < 8 * 3600
QUALIFY row_number() OVER (PARTITION BY f_id_sep ORDER BY t DESC, sfplid DESC) = 1
