-- uses: forecast_lists, forecast_issues
WITH issues AS (
    SELECT forecast_id, count(*) AS versions, max(t_start_short) AS start FROM forecast_issues GROUP BY ALL
), lists AS (
    SELECT forecast_id, count(*) > count(DISTINCT row_code) AS differing, count(DISTINCT len(entries)) > 1 AS ragged,
        bool_or(row_code = 1006) AS typed,
        any_value([if(regexp_full_match(e, '[+-]?\d+'), try_cast(e AS BIGINT), NULL) FOR e IN entries])
            FILTER (row_code = 1005) AS hours
    FROM forecast_lists GROUP BY forecast_id
)
SELECT forecast_id, CASE
    WHEN versions > 1 OR differing THEN 'conflict'
    WHEN differing IS NULL THEN 'no_data'
    WHEN hours IS NULL THEN 'no_hours'
    WHEN NOT typed THEN 'no_types'
    WHEN ragged THEN 'ragged'
    WHEN start IS NULL THEN 'bad_start'
    WHEN len([h FOR h IN hours IF h BETWEEN 0 AND 23]) < len(hours) THEN 'bad_hour'
    WHEN list_bool_or([hours[i] = hours[i + 1] FOR i IN range(1, len(hours))]) THEN 'repeated_step'
    END AS reason
FROM issues LEFT JOIN lists USING (forecast_id)
WHERE reason IS NOT NULL
