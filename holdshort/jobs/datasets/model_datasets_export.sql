WITH kept AS (
    SELECT *, timezone('Europe/Amsterdam', t_predict) AS local,
        CASE WHEN trwy = '36L' AND center_crossing != '-' THEN center_crossing END AS crossing,
        row_number() OVER (PARTITION BY horizon ORDER BY t_predict, sample_id) AS place,
        (count(*) OVER (PARTITION BY horizon))::DOUBLE AS n
    FROM departure_history
    WHERE temp >= 3 AND s_missed_rwy = 0 AND s_missed_red_zone = 0
        AND regexp_extract(depgnr, '[A-Za-z]+') NOT IN ('', 'S')
)
SELECT sample_id, horizon,
    CASE WHEN place <= n * 0.7e0 THEN 'TRAIN' WHEN place <= n * 0.85e0 THEN 'VALIDATE' ELSE 'TEST' END AS dtype,
    make_timestamp(epoch_us(t_predict)) AS t_predict, make_timestamp(epoch_us(t_taxi_end)) AS t_taxi_end, t_taxi,
    trwy, crossing AS center_crossing, trwy || coalesce('_' || crossing, '') AS trwy_ext,
    actype, wtc, depgnr, sid, n_civil, n_dep, n_arr,
    rvr5000_1000, rvr1500_300, rvr550_200, rvr350, rvrcat, wind_dir, wind_dir_std, wind_spd, wind_spd_std,
    wind_stoten, temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000,
    plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2,
    dayofyear(local)::INT AS local_doy,
    dayofweek(local)::INT AS local_dow,
    (hour(local) * 60 + minute(local))::INT AS local_mod,
    week(local)::INT AS local_week
FROM kept
