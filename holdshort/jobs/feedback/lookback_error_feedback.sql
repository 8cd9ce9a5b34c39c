-- uses: outside_predictions
WITH scored AS (
    SELECT *, epoch(t_predict) AS asked, epoch(t_taxi_end) AS ended FROM outside_predictions WHERE horizon = 30
)
SELECT p.sample_id, p.dtype, p.prediction,
    coalesce(avg(o.error) FILTER (o.ended > p.asked - 3316.894), 0) AS short_error,
    coalesce(avg(o.error), 0) AS long_error,
    p.prediction - (0.08 * short_error + 0.14 * long_error) AS adjusted_minus,
    p.prediction + (0.08 * short_error + 0.14 * long_error) AS adjusted_plus
FROM scored p LEFT JOIN scored o ON o.ended > p.asked - 608838.948 AND o.ended < p.asked
GROUP BY p.sample_id, p.dtype, p.prediction
