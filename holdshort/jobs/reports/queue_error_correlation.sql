-- uses: own_queue_times, outside_predictions
SELECT final_trwy, count(*) AS n_flights, avg(queued) AS mean_queue_seconds, avg(error) AS mean_error,
    nullif(corr(queued, t_taxi), 'NaN') AS corr_taxi, nullif(corr(queued, error), 'NaN') AS corr_error
FROM own_queue_times JOIN outside_predictions USING (sample_id, t_taxi)
GROUP BY final_trwy
