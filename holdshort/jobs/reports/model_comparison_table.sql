-- uses: run_results_load
WITH runs AS (
    SELECT *,
        try_cast(regexp_extract(dataset_train, '_h(0|30|120|180)$', 1) AS BIGINT) AS train_horizon,
        try_cast(regexp_extract(dataset_test, '_h(0|30|120|180)$', 1) AS BIGINT) AS tested,
        if(row_number() OVER (
            PARTITION BY model_type, train_horizon, tested ORDER BY run_time DESC NULLS LAST, line_id DESC) = 1,
            tested, NULL) AS counts_at
    FROM run_results_load
)
SELECT model_type, train_horizon, count(*) AS n_runs,
    max(pct_2min) FILTER (counts_at = 0) AS pct_h0,
    max(pct_2min) FILTER (counts_at = 30) AS pct_h30,
    max(pct_2min) FILTER (counts_at = 120) AS pct_h120,
    max(pct_2min) FILTER (counts_at = 180) AS pct_h180,
    max(mae) FILTER (counts_at = train_horizon) AS mae,
    max(rmse) FILTER (counts_at = train_horizon) AS rmse,
    max(pct_5min) FILTER (counts_at = train_horizon) AS pct_5min,
    max(pct_7min) FILTER (counts_at = train_horizon) AS pct_7min
FROM runs
WHERE model_type IS NOT NULL AND train_horizon IS NOT NULL AND tested IS NOT NULL
GROUP BY model_type, train_horizon
