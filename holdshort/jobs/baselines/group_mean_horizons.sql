-- uses: model_datasets_export
WITH train AS (
    SELECT *, horizon AS train_horizon FROM model_datasets_export WHERE dtype != 'TEST'
), scored AS (
    SELECT *, t_taxi - coalesce(by_gate, by_runway, overall) AS error
    FROM (SELECT * FROM model_datasets_export WHERE dtype = 'TEST')
    CROSS JOIN (SELECT train_horizon, count(*) AS n_train, avg(t_taxi) AS overall FROM train GROUP BY ALL)
    LEFT JOIN (SELECT train_horizon, trwy_ext, wtc, avg(t_taxi) AS by_runway FROM train GROUP BY ALL)
        USING (train_horizon, trwy_ext, wtc)
    LEFT JOIN (SELECT train_horizon, depgnr, trwy_ext, wtc, avg(t_taxi) AS by_gate FROM train GROUP BY ALL)
        USING (train_horizon, depgnr, trwy_ext, wtc)
)
SELECT train_horizon, horizon AS test_horizon, n_train, count(*) AS n_test,
    sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae,
    100 * avg((abs(error) < 120)::INT) AS pct_2min,
    100 * avg((abs(error) < 300)::INT) AS pct_5min,
    100 * avg((abs(error) < 420)::INT) AS pct_7min
FROM scored
GROUP BY ALL
