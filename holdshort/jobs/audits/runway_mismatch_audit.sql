SELECT horizon, count(*) AS n_rows, count(*) - count(trwy) AS n_no_plan,
    count(*) FILTER (NOT contains(string_split(rwy, '/'), trwy)) AS n_planned_mismatch,
    count(*) FILTER (NOT contains(string_split(rwy, '/'), final_trwy)) AS n_final_mismatch
FROM departure_history
GROUP BY horizon
