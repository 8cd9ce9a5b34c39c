-- uses: outside_predictions
WITH quartiles AS (
    SELECT horizon, dtype, quantile_cont(-error, [0.25, 0.5, 0.75]::DOUBLE[]) AS q FROM outside_predictions GROUP BY ALL
)
SELECT horizon, dtype, count(*) AS n_scored, q[1] AS q1, q[2] AS q2, q[3] AS q3,
    min(-error) FILTER (inside) AS whisker_low, max(-error) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, -error BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM outside_predictions JOIN quartiles USING (horizon, dtype)
)
GROUP BY horizon, dtype, q
