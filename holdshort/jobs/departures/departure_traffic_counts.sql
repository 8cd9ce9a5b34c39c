-- uses: departure_horizon_states, flight_versions_build
SELECT p.flt_sep_id, horizon,
    count(*) FILTER (civ_reg_gnr) AS n_civil,
    count(*) FILTER (NOT civ_reg_gnr AND dep_arr = 0) AS n_dep,
    count(*) FILTER (NOT civ_reg_gnr AND dep_arr = 1) AS n_arr
FROM departure_horizon_states p JOIN flight_versions_build v ON valid_from <= t_predict AND t_predict < valid_to
WHERE abs(date_diff('second', p.obt_predict, [v.obt_predict, v.at_predict][dep_arr + 1])) <= 600
GROUP BY ALL
