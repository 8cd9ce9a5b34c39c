SELECT 'raw_dep_h' || horizon AS dataset_name,
    * REPLACE (make_timestamp(epoch_us(t_predict)) AS t_predict, make_timestamp(epoch_us(t_taxi_end)) AS t_taxi_end)
FROM departure_history
