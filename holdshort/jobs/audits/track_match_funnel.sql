-- uses: commercial_departures, flight_tracks, departure_track_match
SELECT
    (SELECT count(*) FROM commercial_departures) AS n_flights,
    (SELECT count(t0_predict) FROM commercial_departures) AS n_with_request,
    count(DISTINCT flt_sep_id) FILTER (t0_predict IS NOT NULL) AS n_with_track,
    count(DISTINCT flt_sep_id) FILTER (t0_predict IS NOT NULL AND movement_type = 'dep') AS n_with_departure,
    (SELECT count(*) FROM departure_track_match) AS n_matched,
    (SELECT coalesce(sum(n_candidates - 1), 0)::BIGINT FROM departure_track_match) AS n_surplus,
    count(DISTINCT flt_sep_id) FILTER (movement_type = 'arr') AS n_to_arrival,
    count(DISTINCT flt_sep_id) FILTER (movement_type = 'double') AS n_to_double,
    count(DISTINCT flt_sep_id) FILTER (movement_type IS NULL) AS n_to_untyped
FROM flight_tracks
