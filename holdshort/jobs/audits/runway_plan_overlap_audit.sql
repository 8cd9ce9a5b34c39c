-- uses: candidate_plans
SELECT flt_sep_id, horizon, t_publish, count(*) AS n_plans FROM candidate_plans GROUP BY ALL HAVING count(*) > 1
