-- The logged updates that have a key and a real time, with their epochs as timestamps.
WITH times AS (
    SELECT log_id, CASE WHEN COLUMNS(* EXCLUDE log_id) BETWEEN 31536000 AND 253402300799
        THEN make_timestamp(COLUMNS(* EXCLUDE log_id) * 1000000) END
    FROM (
        SELECT log_id, t, eobt, etd, retd, atd, eta, ata, aibt, aobt, eibt, etot, tsat,
            ttot, asrt, sobt, tobt, slot, ctot
        FROM flight_log
    )
)
SELECT times.*, sfplid, acid, adep, dest, actype, firdelay, trwy, lrwy, depgnr, arrgnr, sid, stack, reg,
    deicing_state, center_crossing
FROM times JOIN flight_log USING (log_id)
WHERE times.t IS NOT NULL AND sfplid IS NOT NULL AND acid IS NOT NULL
