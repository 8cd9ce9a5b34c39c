-- uses: candidate_plans
SELECT * EXCLUDE valid_to
FROM candidate_plans
QUALIFY row_number() OVER (
    PARTITION BY flt_sep_id, horizon ORDER BY t_publish DESC, wfs_id DESC NULLS FIRST, valid_from DESC) = 1
