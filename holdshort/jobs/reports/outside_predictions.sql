-- The modelled samples that the outside service has scored, with its error.
-- uses: model_datasets_export
SELECT sample_id, horizon, dtype, t_predict, t_taxi_end, t_taxi, predicted_t_taxi AS prediction,
    t_taxi - prediction AS error
FROM model_datasets_export JOIN external_scores USING (sample_id)
WHERE prediction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY file_name DESC, prediction DESC) = 1
