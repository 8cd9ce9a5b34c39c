WITH files AS (
    SELECT file_name, count(*) AS n_rows, list_sort(list((sample_id, predicted_t_taxi))) AS content
    FROM external_scores GROUP BY file_name
), horizons AS (
    SELECT n_rows, max(horizon) AS horizon
    FROM (SELECT horizon, count(*) AS n_rows FROM departure_history GROUP BY ALL) GROUP BY ALL
)
SELECT file_name, n_rows, horizon, if(horizon IS NULL, NULL, lag(file_name) OVER deliveries) AS previous_file,
    if(previous_file IS NULL, NULL, content IS NOT DISTINCT FROM lag(content) OVER deliveries) AS same_content
FROM files LEFT JOIN horizons USING (n_rows)
WINDOW deliveries AS (PARTITION BY horizon ORDER BY file_name)
