-- uses: tracked_reports
SELECT f_id_sep, f_id, track_start, max(t) AS track_end, count(*) AS n_reports,
    coalesce(sum(gap - 1), 0)::BIGINT AS s_missed, coalesce(max(gap), 0) AS longest_gap
FROM tracked_reports
GROUP BY ALL
