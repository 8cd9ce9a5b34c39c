-- uses: model_datasets_export
WITH cells AS (
    SELECT sample_id, horizon, dtype, unnest([24, 48]) AS wanted, unnest([local_doy, local_mod]) AS x
    FROM model_datasets_export
), ordered AS (
    SELECT horizon, wanted, x, row_number() OVER (PARTITION BY horizon, wanted ORDER BY x) - 1 AS place,
        lead(x, 1, x) OVER (PARTITION BY horizon, wanted ORDER BY x) AS next_x
    FROM cells WHERE dtype = 'TRAIN'
), levels AS (
    SELECT horizon, wanted, count(*) AS n, least(wanted, n) - 1 AS steps, unnest(range(least(wanted, n))) AS k
    FROM ordered GROUP BY horizon, wanted HAVING n >= 2
), knots AS (
    SELECT horizon, wanted, k / steps AS level, x + (k * (n - 1) / steps - place) * (next_x - x) AS knot
    FROM levels JOIN ordered USING (horizon, wanted)
    WHERE place = k * (n - 1) // steps
), brackets AS (
    SELECT horizon, wanted, x, min(knot) AS lowest, max(knot) AS highest,
        max([level, knot]) FILTER (knot <= x) AS below, min([level, knot]) FILTER (knot >= x) AS above
    FROM (SELECT DISTINCT horizon, wanted, x FROM cells) JOIN knots USING (horizon, wanted)
    GROUP BY horizon, wanted, x
), mapped AS (
    SELECT *, CASE WHEN x <= lowest THEN 0 WHEN x >= highest THEN 1 WHEN below[2] = x THEN (below[1] + above[1]) / 2
        ELSE below[1] + (above[1] - below[1]) * (x - below[2]) / (above[2] - below[2]) END AS level
    FROM brackets
)
SELECT sample_id, horizon, dtype,
    max(level) FILTER (wanted = 24) AS doy_level, max(level) FILTER (wanted = 48) AS mod_level
FROM cells LEFT JOIN mapped USING (horizon, wanted, x)
GROUP BY ALL
