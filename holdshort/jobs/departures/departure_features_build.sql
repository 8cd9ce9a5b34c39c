-- uses: departure_horizon_states, departure_track_match, taxi_movements_build
-- uses: departure_traffic_counts, departure_forecast_lookup, departure_runway_plan_lookup
SELECT s.* EXCLUDE local, final_trwy, t0_predict, f_id_sep, m.t_taxi, t_taxi_start, t_taxi_end, m.rwy, red_zone,
    s_missed_rwy, s_missed_red_zone, t_spent, n_civil, n_dep, n_arr,
    rvr5000_1000, rvr1500_300, rvr550_200, rvr350, rvrcat, wind_dir, wind_dir_std, wind_spd, wind_spd_std,
    wind_stoten, temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000,
    plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2,
    dayofyear(local)::INT AS local_doy,
    dayofweek(local)::INT AS local_dow,
    (hour(local) * 60 + minute(local))::INT AS local_mod,
    week(local)::INT AS local_week
FROM (SELECT *, timezone('Europe/Amsterdam', timezone('UTC', t_predict)) AS local FROM departure_horizon_states) s
JOIN departure_track_match USING (flt_sep_id)
JOIN taxi_movements_build m USING (f_id_sep)
JOIN departure_traffic_counts USING (flt_sep_id, horizon)
JOIN departure_forecast_lookup USING (flt_sep_id, horizon)
JOIN departure_runway_plan_lookup USING (flt_sep_id, horizon)
