SELECT horizon, count(*) AS n_rows,
    count(*) FILTER (no_weather) AS n_no_weather, count(*) FILTER (no_plan) AS n_no_plan,
    count(*) FILTER (no_weather AND no_plan) AS n_neither
FROM (
    SELECT horizon, coalesce(plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2) IS NULL AS no_plan,
        rvrcat IS NULL AND coalesce(
            rvr5000_1000, rvr1500_300, rvr550_200, rvr350, wind_dir, wind_dir_std, wind_spd, wind_spd_std,
            wind_stoten, temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000) IS NULL AS no_weather
    FROM departure_history
)
GROUP BY horizon
