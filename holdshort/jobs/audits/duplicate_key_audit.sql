WITH counted(table_name, complete, n) AS (
    SELECT 'positions', t IS NOT NULL AND f_id IS NOT NULL, count(*)
    FROM positions GROUP BY t, f_id
    UNION ALL
    SELECT 'flight_log', sfplid IS NOT NULL AND acid IS NOT NULL AND t IS NOT NULL, count(*)
    FROM flight_log GROUP BY sfplid, acid, t
    UNION ALL
    SELECT 'aircraft_types', designator IS NOT NULL, count(*)
    FROM aircraft_types GROUP BY designator
    UNION ALL
    SELECT 'forecast_values', forecast_id IS NOT NULL AND row_code IS NOT NULL, count(*)
    FROM forecast_values GROUP BY forecast_id, row_code
    UNION ALL
    SELECT 'runway_forms', form_timestamp IS NOT NULL AND t_start IS NOT NULL, count(*)
    FROM runway_forms GROUP BY form_timestamp, t_start
    UNION ALL
    SELECT 'departure_history', flt_sep_id IS NOT NULL AND t_predict IS NOT NULL, count(*)
    FROM departure_history GROUP BY flt_sep_id, t_predict
), tables AS (
    SELECT unnest(['positions', 'flight_log', 'aircraft_types', 'forecast_values', 'runway_forms', 'departure_history'])
        AS table_name
)
SELECT table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS n_null_key,
    count(*) FILTER (complete) AS n_keys,
    count(*) FILTER (complete AND n > 1) AS n_repeated_keys,
    coalesce(sum(n - 1) FILTER (complete), 0)::BIGINT AS n_surplus,
    coalesce(max(n) FILTER (complete), 0) AS max_copies
FROM tables LEFT JOIN counted USING (table_name)
GROUP BY table_name
