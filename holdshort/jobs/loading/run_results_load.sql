WITH records AS (
    SELECT line_id, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS r
    FROM (SELECT line_id, replace(line_text, '''', '"') AS line FROM result_lines)
)
SELECT min(line_id) AS line_id,
    r ->> 'name' AS run_name,
    try_cast(r ->> 'RMSE' AS DOUBLE) AS rmse,
    try_cast(r ->> 'MAE' AS DOUBLE) AS mae,
    try_cast(r ->> '% <2 min' AS DOUBLE) AS pct_2min,
    try_cast(r ->> '% <5 min' AS DOUBLE) AS pct_5min,
    try_cast(r ->> '% <7 min' AS DOUBLE) AS pct_7min,
    coalesce(
        make_timestamp(try_cast(try_cast(r ->> 'time' AS DOUBLE) * 1e6 AS BIGINT)),
        try_strptime(r ->> 'time', '%Y-%m-%d %H:%M:%S')) AS run_time,
    try_cast(r ->> 't' AS DOUBLE) AS fit_seconds,
    r ->> 'dataset_train' AS dataset_train,
    r ->> 'dataset_test' AS dataset_test,
    r ->> 'model_type' AS model_type,
    r ->> 'eval_type' AS eval_type
FROM records
WHERE r IS NOT NULL
GROUP BY ALL
