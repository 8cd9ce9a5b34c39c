-- Each commercial departure beside the tracks of its callsign that start while it is logged.
-- uses: commercial_departures, taxi_movements_build
SELECT *
FROM commercial_departures
JOIN taxi_movements_build ON f_id = acid AND track_start >= flt_sep_first AND track_start < flt_sep_last
