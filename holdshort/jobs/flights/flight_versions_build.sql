-- uses: flights_identify, flight_log_clean
SELECT flt_sep_id, flown, flt_sep_first, flt_sep_last, t AS valid_from,
    coalesce(lead(t) OVER (PARTITION BY flt_sep_id ORDER BY t), t) AS valid_to, u.*
FROM flights_identify f
JOIN flight_log_clean u ON f.sfplid = u.sfplid AND f.acid = u.acid AND t BETWEEN flt_sep_first AND flt_sep_last
