-- uses: first_reports
SELECT t, f_id, trk, x, y, fl, gs, heading, mode_s
FROM first_reports
WHERE epoch(t)::BIGINT IN (SELECT asrt FROM flight_log WHERE asrt >= 31536000)
