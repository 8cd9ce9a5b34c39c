-- Each prediction beside every runway plan then published for its off-block time.
-- uses: departure_horizon_states, runway_plans_build
SELECT flt_sep_id, horizon, runway_plans_build.*
FROM departure_horizon_states
LEFT JOIN runway_plans_build ON valid_from <= obt_predict AND obt_predict < valid_to AND t_publish <= t_predict
