-- The feature table in the place of the departure archive, for the statements that follow.
-- uses: departure_features_build
-- replaces: departure_history
SELECT * REPLACE (timezone('UTC', t_predict) AS t_predict), flt_sep_id AS sample_id FROM departure_features_build
