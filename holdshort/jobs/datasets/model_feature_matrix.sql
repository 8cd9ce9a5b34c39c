-- uses: calendar_quantile_features, numeric_feature_scaling, category_codes
WITH blocks AS (
    SELECT horizon, feature, coalesce(max(n_codes), 0) AS size,
        5 + sum(size) OVER (PARTITION BY horizon ORDER BY feature) - size AS start
    FROM category_codes WHERE feature IN (1, 2, 7, 8, 17, 19)
    GROUP BY horizon, feature
), entries AS (
    SELECT sample_id, horizon, unnest(range(5)) AS column_no,
        unnest([coalesce(mod_level, 0), n_dep, dew, lightning, rvr5000_2000]) AS entry_value
    FROM calendar_quantile_features JOIN numeric_feature_scaling USING (sample_id, horizon)
    UNION ALL
    SELECT sample_id, horizon, start + code, 1 FROM category_codes JOIN blocks USING (horizon, feature) WHERE code >= 0
)
SELECT sample_id, horizon, column_no::INT AS column_no, entry_value, n_columns
FROM entries JOIN (SELECT horizon, max(start + size)::INT AS n_columns FROM blocks GROUP BY ALL) USING (horizon)
