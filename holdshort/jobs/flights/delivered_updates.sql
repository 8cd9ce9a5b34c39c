-- The good flight-plan lines, numbered after every logged update.
SELECT (SELECT coalesce(max(log_id), 0) FROM flight_log)::HUGEINT
        + row_number() OVER (ORDER BY file_name, line_id) AS log_id,
    try_cast(f[1] AS BIGINT) AS t, try_cast(f[2] AS BIGINT) AS sfplid, f[3] AS acid,
    f[4] AS adep, f[5] AS dest, try_cast(f[6] AS BIGINT) AS eobt,
    f[7] AS actype, try_cast(f[10] AS BIGINT) AS etd, try_cast(f[11] AS BIGINT) AS retd,
    try_cast(f[12] AS BIGINT) AS atd, try_cast(f[13] AS BIGINT) AS eta, try_cast(f[14] AS BIGINT) AS ata,
    try_cast(f[15] AS BIGINT) AS aibt, try_cast(f[16] AS BIGINT) AS aobt, try_cast(f[17] AS BIGINT) AS eibt,
    try_cast(f[18] AS BIGINT) AS etot, try_cast(f[19] AS BIGINT) AS tsat, try_cast(f[20] AS BIGINT) AS ttot,
    try_cast(f[21] AS BIGINT) AS asrt, try_cast(f[22] AS BIGINT) AS sobt, try_cast(f[23] AS BIGINT) AS tobt,
    try_cast(f[24] AS BIGINT) AS slot, try_cast(f[25] AS BIGINT) AS firdelay, f[26] AS trwy,
    f[27] AS lrwy, f[28] AS depgnr, f[29] AS arrgnr,
    f[30] AS sid, try_cast(f[37] AS BIGINT) AS ctot, f[42] AS stack,
    f[43] AS reg, f[49] AS deicing_state, f[50] AS center_crossing
FROM (
    SELECT *, [nullif(v, '') FOR v IN string_split(replace(line_text, ' ', ''), ';')] AS f
    FROM feed_lines WHERE ends_with(file_name, '.flt.gz')
)
WHERE len(f) >= 51 AND list_bool_and([
    f[k] IS NULL OR (regexp_full_match(f[k], '[+-]?\d+') AND try_cast(f[k] AS BIGINT) IS NOT NULL)
    FOR k IN [1, 2, 6, 37] || range(10, 26)])
