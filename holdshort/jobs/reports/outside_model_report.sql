-- uses: model_datasets_export, outside_predictions
SELECT horizon, dtype, count(*) AS n_rows, count(error) AS n_scored, avg(-error) AS bias,
    sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae,
    100 * avg((abs(error) < 120)::INT) AS pct_2min,
    100 * avg((abs(error) < 300)::INT) AS pct_5min,
    100 * avg((abs(error) < 420)::INT) AS pct_7min
FROM model_datasets_export LEFT JOIN outside_predictions USING (sample_id, horizon, dtype)
GROUP BY ALL
