-- uses: own_queue_times
SELECT grain, year(local)::INT AS local_year, if(grain = 'month', month(local), dayofyear(local))::INT AS period_no,
    count(*) AS n_flights, avg(queued) AS mean_queue_seconds
FROM (SELECT *, timezone('Europe/Amsterdam', t_taxi_end) AS local FROM own_queue_times),
    (VALUES ('month'), ('day')) grains(grain)
GROUP BY ALL
