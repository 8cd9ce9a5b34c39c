SELECT column_name,
    count(*) FILTER (minutes = 0) AS nulls_h0,
    count(*) FILTER (minutes = 30) AS nulls_h30,
    count(*) FILTER (minutes = 120) AS nulls_h120,
    count(*) FILTER (minutes = 180) AS nulls_h180,
    count(*) AS nulls_total
FROM (
    UNPIVOT (SELECT horizon AS minutes, COLUMNS(*) IS NULL FROM departure_history)
    ON COLUMNS(* EXCLUDE minutes) INTO NAME column_name VALUE is_null
)
WHERE is_null
GROUP BY column_name
