-- uses: category_codes
SELECT sample_id, horizon, dtype,
    v[1] AS trwy, v[2] AS actype, v[3] AS depgnr, v[4] AS sid, v[5] AS wtc,
    v[6] AS rvrcat, v[7] AS wind_dir, v[8] AS plr1, v[9] AS plr2, v[10] AS ptr1,
    v[11] AS ptr2, v[12] AS alr1, v[13] AS alr2, v[14] AS atr1, v[15] AS atr2,
    v[16] AS local_doy, v[17] AS local_dow, v[18] AS local_mod, v[19] AS local_week, v[20] AS trwy_ext,
    v[21] AS center_crossing
FROM (SELECT sample_id, horizon, dtype, list(code ORDER BY feature) AS v FROM category_codes GROUP BY 1, 2, 3)
