-- uses: departure_horizon_states, forecast_table_build
SELECT flt_sep_id, horizon, forecast_id, t_publish,
    rvr5000_1000, rvr1500_300, rvr550_200, rvr350, rvrcat, wind_dir, wind_dir_std, wind_spd, wind_spd_std,
    wind_stoten, temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000
FROM departure_horizon_states
LEFT JOIN forecast_table_build ON valid_from <= obt_predict AND obt_predict < valid_to AND t_publish <= t_predict
QUALIFY row_number() OVER (PARTITION BY flt_sep_id, horizon ORDER BY forecast_id DESC) = 1
