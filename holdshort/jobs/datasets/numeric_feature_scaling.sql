-- uses: model_datasets_export
WITH cells AS (
    SELECT sample_id, horizon, dtype, unnest(range(19)) AS feature, unnest([
        n_civil, n_dep, n_arr, rvr5000_1000, rvr1500_300, rvr550_200, rvr350, wind_dir_std, wind_spd, wind_spd_std,
        wind_stoten, temp, dew, snow, snow_heavy, rain_cool, cb, lightning, rvr5000_2000])::DOUBLE AS x
    FROM model_datasets_export
), filled AS (
    SELECT * REPLACE (coalesce(x, middle) AS x)
    FROM cells
    LEFT JOIN (SELECT horizon, feature, median(x) AS middle FROM cells WHERE dtype = 'TRAIN' GROUP BY ALL)
        USING (horizon, feature)
), moments AS (
    SELECT horizon, feature, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM filled WHERE dtype = 'TRAIN' GROUP BY ALL
), scaled AS (
    SELECT sample_id, horizon, dtype, list(coalesce((x - centre) / spread, 0) ORDER BY feature) AS v
    FROM filled LEFT JOIN moments USING (horizon, feature)
    GROUP BY sample_id, horizon, dtype
)
SELECT sample_id, horizon, dtype,
    v[1] AS n_civil, v[2] AS n_dep, v[3] AS n_arr, v[4] AS rvr5000_1000, v[5] AS rvr1500_300,
    v[6] AS rvr550_200, v[7] AS rvr350, v[8] AS wind_dir_std, v[9] AS wind_spd, v[10] AS wind_spd_std,
    v[11] AS wind_stoten, v[12] AS temp, v[13] AS dew, v[14] AS snow, v[15] AS snow_heavy,
    v[16] AS rain_cool, v[17] AS cb, v[18] AS lightning, v[19] AS rvr5000_2000
FROM scaled
