-- uses: run_results_load
SELECT dataset_test,
    (row_number() OVER (PARTITION BY dataset_test ORDER BY pct_2min DESC, mae NULLS LAST, line_id))::INT AS place,
    line_id, run_name, model_type, pct_2min, mae
FROM run_results_load
WHERE dataset_test IS NOT NULL AND pct_2min IS NOT NULL
QUALIFY place <= 10
