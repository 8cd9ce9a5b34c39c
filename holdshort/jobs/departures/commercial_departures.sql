-- uses: commercial_versions
SELECT flt_sep_id, acid, flt_sep_first, flt_sep_last, count(*) AS n_versions, max(asrt) AS t0_predict,
    any_value(trwy) FILTER (t = flt_sep_last) AS final_trwy
FROM commercial_versions
GROUP BY flt_sep_id, acid, flt_sep_first, flt_sep_last
