-- uses: model_datasets_export
WITH dated AS (
    SELECT *, 12 * year(t_taxi_end) + month(t_taxi_end) AS number, (number - min(number) OVER ())::INT AS own_month
    FROM model_datasets_export WHERE horizon = 30
), train AS (
    SELECT *
    FROM dated, (VALUES (1), (3), (6), (9), (12), (0)) windows(window_months), range(12, 24) months(tested)
    WHERE own_month < tested AND (window_months = 0 OR own_month >= tested - window_months)
), scored AS (
    SELECT *, t_taxi - coalesce(by_gate, by_runway, overall) AS error
    FROM dated
    JOIN (SELECT window_months, tested, count(*) AS n_train, avg(t_taxi) AS overall FROM train GROUP BY ALL)
        ON tested = own_month
    LEFT JOIN (SELECT window_months, tested, trwy_ext, wtc, avg(t_taxi) AS by_runway FROM train GROUP BY ALL)
        USING (window_months, tested, trwy_ext, wtc)
    LEFT JOIN (SELECT window_months, tested, depgnr, trwy_ext, wtc, avg(t_taxi) AS by_gate FROM train GROUP BY ALL)
        USING (window_months, tested, depgnr, trwy_ext, wtc)
)
SELECT window_months, own_month AS month_index, n_train, count(*) AS n_test,
    sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae,
    100 * avg((abs(error) < 120)::INT) AS pct_2min,
    100 * avg((abs(error) < 300)::INT) AS pct_5min,
    100 * avg((abs(error) < 420)::INT) AS pct_7min
FROM scored
GROUP BY ALL
