-- The modelled departures of the main horizon with their time-spent record as JSON.
-- uses: model_datasets_export
SELECT sample_id, final_trwy, t_taxi, t_taxi_end, try_cast(replace(t_spent, '''', '"') AS JSON) AS spent
FROM departure_history SEMI JOIN model_datasets_export USING (sample_id)
WHERE horizon = 30
