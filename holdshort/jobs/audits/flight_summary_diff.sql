-- uses: commercial_departures, commercial_versions
SELECT d.flt_sep_id, t0_predict, asrt AS last_asrt, if(t IS NULL, 'missing', 'unequal') AS difference
FROM commercial_departures d LEFT JOIN commercial_versions v ON v.flt_sep_id = d.flt_sep_id AND t = d.flt_sep_last
WHERE t0_predict IS NOT NULL AND (t IS NULL OR asrt != t0_predict)
