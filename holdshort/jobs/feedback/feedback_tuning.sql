-- uses: outside_predictions
WITH known AS (
    SELECT * FROM outside_predictions WHERE horizon = 30 AND dtype != 'TEST'
), windows(window_no, window_seconds) AS (
    SELECT n::INT, round(1800 * pow(1008, n / 19), 3) FROM range(20) numbers(n)
    UNION ALL VALUES (-1, 3316.894), (-2, 608838.948)
), means AS (
    SELECT p.sample_id, p.t_taxi, p.prediction, window_no, window_seconds, coalesce(avg(o.error), 0) AS mean
    FROM (SELECT *, epoch(t_predict) - window_seconds AS since FROM known, windows WHERE dtype = 'VALIDATE') p
    LEFT JOIN known o ON epoch(o.t_taxi_end) > since AND o.t_taxi_end < p.t_predict
    GROUP BY ALL
), corrected AS (
    SELECT *, sum(mean * CASE window_no WHEN -1 THEN 0.08 WHEN -2 THEN 0.14 END) OVER (PARTITION BY sample_id) AS fixed
    FROM means
), rates AS (
    SELECT direction, window_no, pct::INT AS factor_pct, window_seconds,
        100 * avg((abs(prediction + direction * (fixed + pct / 100 * mean) - t_taxi) < 120)::INT) AS pct_2min,
        100 * avg((abs(prediction - t_taxi) < 120)::INT) AS unadjusted
    FROM corrected, (VALUES (-1), (1)) directions(direction), range(101) factors(pct)
    WHERE window_no >= 0
    GROUP BY ALL
)
SELECT * EXCLUDE unadjusted, pct_2min > unadjusted
    AND row_number() OVER (PARTITION BY direction ORDER BY pct_2min DESC, window_no, factor_pct) = 1 AS is_best
FROM rates
