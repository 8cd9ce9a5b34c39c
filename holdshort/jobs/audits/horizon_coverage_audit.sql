-- uses: departure_track_match, departure_horizon_states
WITH counted AS (
    SELECT minutes::BIGINT AS horizon,
        (SELECT count(*) FROM departure_track_match) AS n_flights,
        (SELECT count(*) FROM departure_track_match JOIN departure_horizon_states USING (flt_sep_id)
            WHERE departure_horizon_states.horizon = minutes) AS n_covered,
        (SELECT count(*) FROM departure_track_match ANTI JOIN departure_horizon_states USING (flt_sep_id)) AS never
    FROM (VALUES (0), (30), (120), (180)) horizons(minutes)
)
SELECT horizon, n_flights, n_covered, n_flights - n_covered AS n_missing, never AS n_never_covered FROM counted
