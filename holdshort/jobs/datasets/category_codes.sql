-- Each sample's categorical features, numbered from 0, with the code of its value and the number of codes.
-- uses: model_datasets_export
WITH cells AS (
    SELECT sample_id, horizon, dtype, unnest(range(21)) AS feature, unnest([
        trwy, actype, depgnr, sid, wtc, rvrcat, wind_dir::VARCHAR, plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2,
        local_doy::VARCHAR, local_dow::VARCHAR, local_mod::VARCHAR, local_week::VARCHAR,
        trwy_ext, center_crossing]) AS x
    FROM model_datasets_export
), categories AS (
    SELECT *, count(*) OVER (PARTITION BY horizon, feature) AS n_codes, row_number() OVER (
        PARTITION BY horizon, feature
        ORDER BY if(feature IN (6, 15, 16, 17, 18), try_cast(x AS BIGINT), 0) NULLS LAST, x NULLS LAST) - 1 AS code
    FROM (SELECT DISTINCT horizon, feature, x FROM cells WHERE dtype = 'TRAIN')
)
SELECT s.* EXCLUDE x, code::INT AS code, n_codes
FROM cells s LEFT JOIN categories c ON c.horizon = s.horizon AND c.feature = s.feature AND c.x IS NOT DISTINCT FROM s.x
