-- uses: model_datasets_export
WITH models AS (
    SELECT horizon AS train_horizon, count(*) AS n_train, avg(t_taxi) AS prediction
    FROM model_datasets_export WHERE dtype != 'TEST' GROUP BY ALL
)
SELECT train_horizon, horizon AS test_horizon, n_train, count(*) AS n_test, prediction,
    sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae,
    100 * avg((abs(error) < 120)::INT) AS pct_2min,
    100 * avg((abs(error) < 300)::INT) AS pct_5min,
    100 * avg((abs(error) < 420)::INT) AS pct_7min
FROM (SELECT *, t_taxi - prediction AS error FROM models, model_datasets_export WHERE dtype = 'TEST')
GROUP BY ALL
