-- uses: forecast_lists, forecast_issues, forecast_rejects
WITH entries AS (
    SELECT forecast_id, row_code, generate_subscripts(entries, 1) AS step, unnest(entries) AS entry
    FROM forecast_lists ANTI JOIN forecast_rejects USING (forecast_id)
), steps AS (
    SELECT forecast_id, step,
        max(number) FILTER (row_code = 1005) AS clock,
        max(entry) FILTER (row_code = 1006) AS f_type,
        max(number) FILTER (row_code = 2001) AS rvr5000_1000,
        max(number) FILTER (row_code = 2003) AS rvr1500_300,
        max(number) FILTER (row_code = 2004) AS rvr550_200,
        max(number) FILTER (row_code = 2005) AS rvr350,
        max(entry) FILTER (row_code = 2011) AS rvrcat,
        max(number) FILTER (row_code = 3001) AS wind_dir,
        max(number) FILTER (row_code = 3002) AS wind_dir_std,
        max(number) FILTER (row_code = 3011) AS wind_spd,
        max(number) FILTER (row_code = 3012) AS wind_spd_std,
        max(number) FILTER (row_code = 3021) AS wind_stoten,
        max(number) FILTER (row_code = 4001) AS temp,
        max(number) FILTER (row_code = 4011) AS dew,
        max(number) FILTER (row_code = 5001) AS snow,
        max(number) FILTER (row_code = 5002) AS snow_heavy,
        max(number) FILTER (row_code = 5011) AS rain_cool,
        max(number) FILTER (row_code = 5021) AS cb,
        max(number) FILTER (row_code = 5031) AS lightning,
        max(number) FILTER (row_code = 6001) AS rvr5000_2000
    FROM (SELECT *, if(regexp_full_match(entry, '[+-]?\d+'), try_cast(entry AS BIGINT), NULL) AS number FROM entries)
    GROUP BY ALL
), advances AS (
    SELECT *,
        (24 + clock - coalesce(lag(clock) OVER (PARTITION BY forecast_id ORDER BY step), hour(t_start_short))) % 24
        AS advance
    FROM steps JOIN forecast_issues USING (forecast_id)
), timed AS (
    SELECT * REPLACE (if(wind_stoten = -99, wind_spd, wind_stoten) AS wind_stoten),
        t_start_short + to_hours((sum(advance) OVER (PARTITION BY forecast_id ORDER BY step))::BIGINT) AS t,
        CASE f_type WHEN 'k' THEN t_publ_short WHEN 'l' THEN t_publ_long END AS t_publish,
        to_minutes(if(f_type = 'k', 30, 90)) AS pad
    FROM advances
)
SELECT forecast_id, t, f_type, t_publish,
    coalesce(make_timestamp((epoch_us(t) + epoch_us(lag(t) OVER along)) // 2), t - pad) AS valid_from,
    coalesce(make_timestamp((epoch_us(t) + epoch_us(lead(t) OVER along)) // 2), t + pad) AS valid_to,
    rvr5000_1000, rvr1500_300, rvr550_200, rvr350, rvrcat, wind_dir, wind_dir_std, wind_spd, wind_spd_std,
    wind_stoten, temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000
FROM timed
WINDOW along AS (PARTITION BY forecast_id ORDER BY step)
QUALIFY year(t) >= 2005 AND year(t_publish) >= 2005
