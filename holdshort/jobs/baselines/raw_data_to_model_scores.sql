-- uses: features_as_history, mean_baseline_horizons, group_mean_horizons
SELECT model_name, test_horizon AS horizon, n_train, n_test, rmse, mae, pct_2min, pct_5min, pct_7min
FROM (
    SELECT 'mean' AS model_name, * FROM mean_baseline_horizons
    UNION ALL BY NAME
    SELECT 'group_mean' AS model_name, * FROM group_mean_horizons
)
WHERE train_horizon = test_horizon
