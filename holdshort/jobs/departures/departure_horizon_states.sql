-- uses: commercial_departures, commercial_versions, aircraft_types_load
SELECT flt_sep_id, horizon::BIGINT AS horizon, t0_predict - to_minutes(horizon) AS t_predict,
    obt_predict, trwy, actype, depgnr, sid, center_crossing, wtc
FROM (SELECT flt_sep_id, t0_predict, unnest([0, 30, 120, 180]) AS horizon FROM commercial_departures)
JOIN commercial_versions USING (flt_sep_id)
LEFT JOIN aircraft_types_load ON designator = actype
WHERE valid_from <= t_predict AND t_predict < valid_to AND obt_predict IS NOT NULL
