-- Reports with the start of their track and the seconds since its previous report.
-- uses: first_reports
SELECT * REPLACE (if(gap < 1800, gap, NULL) AS gap),
    max(if(gap < 1800, NULL, t)) OVER (PARTITION BY f_id ORDER BY t) AS track_start,
    f_id || '_' || epoch(track_start)::BIGINT AS f_id_sep
FROM (SELECT *, date_diff('second', lag(t) OVER (PARTITION BY f_id ORDER BY t), t) AS gap FROM first_reports)
