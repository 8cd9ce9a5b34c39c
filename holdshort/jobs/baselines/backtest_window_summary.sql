-- uses: group_mean_backtest
SELECT window_months, count(*) AS n_folds, sum(n_test)::BIGINT AS n_test,
    weighted_avg(rmse, n_test) AS rmse,
    weighted_avg(mae, n_test) AS mae,
    weighted_avg(pct_2min, n_test) AS pct_2min,
    weighted_avg(pct_5min, n_test) AS pct_5min,
    weighted_avg(pct_7min, n_test) AS pct_7min
FROM group_mean_backtest
GROUP BY window_months
