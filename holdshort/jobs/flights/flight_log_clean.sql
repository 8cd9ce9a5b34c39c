-- uses: timed_updates
SELECT
    t, sfplid, acid, adep, dest, eobt, actype, etd, retd, atd, eta, ata, aibt, aobt, eibt, etot, tsat, ttot, asrt,
    sobt, tobt, slot, firdelay, trwy, lrwy, depgnr, arrgnr, sid, ctot, stack, reg, deicing_state, center_crossing,
    coalesce(actype IN (SELECT designator FROM aircraft_types WHERE description = 'LandPlane'), false) AS landplane,
    coalesce(reg IN (acid, 'N' || acid), false) OR regexp_matches(concat(depgnr, ' ', arrgnr), 'A[12][0-9]|GD|GL|HG')
        AS civ_reg_gnr,
    coalesce(adep = 'EHAM', false) = coalesce(dest = 'EHAM', false) AS is_local,
    [2, 0, 1, 3][1 + (adep = 'EHAM')::INT + 2 * (dest = 'EHAM')::INT] AS dep_arr,
    coalesce(tobt, eobt, sobt) AS obt_predict,
    coalesce(slot, eta) AS at_predict
FROM timed_updates
QUALIFY coalesce(lead(t) OVER (PARTITION BY sfplid, acid ORDER BY t, log_id) > t + INTERVAL 2 SECOND, true)
