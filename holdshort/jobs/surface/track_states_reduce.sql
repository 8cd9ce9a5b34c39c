-- uses: tracked_reports, report_states
WITH marked AS (
    SELECT *, coalesce(gap - 1, 0) AS s_last_contact,
        [locs, queue] IS DISTINCT FROM lag([locs, queue]) OVER (PARTITION BY f_id_sep ORDER BY t) AS changed
    FROM tracked_reports JOIN report_states USING (t, f_id)
)
SELECT t, f_id, f_id_sep, locs, queue, x, y, gs, s_last_contact,
    (sum(s_last_contact) OVER (PARTITION BY f_id_sep, run))::BIGINT AS s_missed
FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY f_id_sep ORDER BY t) AS run FROM marked)
QUALIFY changed
