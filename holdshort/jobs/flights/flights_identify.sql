-- uses: flight_log_clean
WITH starts AS (
    SELECT sfplid, acid, t FROM flight_log_clean
    QUALIFY coalesce(t >= lag(t) OVER (PARTITION BY sfplid, acid ORDER BY t) + INTERVAL 8 HOUR, true)
), actuals AS (
    SELECT sfplid, acid, actual, max(t) AS last_seen
    FROM flight_log_clean, unnest([if(adep = 'EHAM', atd, NULL), if(dest = 'EHAM', ata, NULL)]) times(actual)
    WHERE actual IS NOT NULL
    GROUP BY ALL
), flown_flights AS (
    SELECT concat_ws('_', sfplid, acid, epoch(actual)::BIGINT) AS flt_sep_id, sfplid, acid, true AS flown,
        max(t) AS flt_sep_first, last_seen AS flt_sep_last
    FROM actuals JOIN starts USING (sfplid, acid)
    WHERE t <= last_seen
    GROUP BY sfplid, acid, actual, last_seen
), rest AS (
    SELECT sfplid, acid, t,
        coalesce(t >= lag(t) OVER (PARTITION BY sfplid, acid ORDER BY t) + INTERVAL 8 HOUR, true) AS opens
    FROM flight_log_clean u
    ANTI JOIN flown_flights f ON f.sfplid = u.sfplid AND f.acid = u.acid AND t BETWEEN flt_sep_first AND flt_sep_last
)
SELECT * FROM flown_flights
UNION ALL
SELECT concat_ws('_', sfplid, acid, epoch(max(t))::BIGINT, 'DNF'), sfplid, acid, false, min(t), max(t)
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY sfplid, acid ORDER BY t) AS number FROM rest)
GROUP BY sfplid, acid, number
