-- uses: first_reports, report_states
WITH slices AS (
    SELECT DISTINCT time_bucket(INTERVAL 4 DAY, t, TIMESTAMP '1970-01-01') AS slice_start FROM first_reports
), seen AS (
    SELECT *, date_diff('second', lag(t) OVER callsign, t) AS gap, coalesce(gap >= 1800, true) AS opens,
        opens OR [locs, queue] != lag([locs, queue]) OVER callsign AS changed
    FROM first_reports JOIN report_states USING (t, f_id)
    JOIN slices ON t >= slice_start - INTERVAL 2 DAY AND t < slice_start + INTERVAL 4 DAY
    WINDOW callsign AS (PARTITION BY slice_start, f_id ORDER BY t)
), numbered AS (
    SELECT *, if(opens, 0, gap - 1) AS s_last_contact,
        max(if(opens, t, NULL)) OVER callsign AS track_start, sum(changed::INT) OVER callsign AS run
    FROM seen
    WINDOW callsign AS (PARTITION BY slice_start, f_id ORDER BY t)
)
SELECT slice_start, t, f_id, f_id || '_' || epoch(track_start)::BIGINT AS f_id_sep, locs, queue, x, y, gs,
    s_last_contact, (sum(s_last_contact) OVER (PARTITION BY slice_start, f_id, run))::BIGINT AS s_missed
FROM numbered
QUALIFY changed AND t >= slice_start
