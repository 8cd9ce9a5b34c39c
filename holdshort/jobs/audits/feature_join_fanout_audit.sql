-- uses: commercial_departures, departure_track_match, departure_horizon_states, forecast_table_build, runway_plans_build
WITH probes AS (
    SELECT * FROM departure_horizon_states SEMI JOIN departure_track_match USING (flt_sep_id)
), sizes AS (
    SELECT 'track' AS join_name, flt_sep_id, 0 AS horizon, coalesce(n_candidates, 0) AS n
    FROM commercial_departures c LEFT JOIN departure_track_match USING (flt_sep_id)
    WHERE c.t0_predict IS NOT NULL
    UNION ALL
    SELECT 'forecast', flt_sep_id, horizon, count(t_publish)
    FROM probes
    LEFT JOIN forecast_table_build ON valid_from <= obt_predict AND obt_predict < valid_to AND t_publish <= t_predict
    GROUP BY flt_sep_id, horizon, forecast_id
    UNION ALL
    SELECT 'runway_plan', flt_sep_id, horizon, count(t_publish)
    FROM probes
    LEFT JOIN runway_plans_build ON valid_from <= obt_predict AND obt_predict < valid_to AND t_publish <= t_predict
    GROUP BY flt_sep_id, horizon, t_publish
), per_probe AS (
    SELECT join_name, sum(n) AS n, count_if(n > 0) AS n_groups, count_if(n > 1) AS n_ambiguous
    FROM sizes GROUP BY join_name, flt_sep_id, horizon
)
SELECT join_name, count(n) AS n_probes, count(n) FILTER (n = 0) AS n_unmatched,
    coalesce(sum(n), 0)::BIGINT AS n_pairs, coalesce(max(n), 0)::BIGINT AS max_candidates,
    coalesce(sum(n_groups), 0)::BIGINT AS n_groups, coalesce(sum(n_ambiguous), 0)::BIGINT AS n_ambiguous
FROM (VALUES ('track'), ('forecast'), ('runway_plan')) names(join_name) LEFT JOIN per_probe USING (join_name)
GROUP BY join_name
