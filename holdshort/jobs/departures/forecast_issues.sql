-- The distinct meta rows with their times parsed.
SELECT forecast_id,
    CASE WHEN regexp_full_match(COLUMNS('^t_'), '\d\d?/\d\d?/\d{4}( \d\d:\d\d:\d\d)?')
        THEN try_strptime(COLUMNS('^t_'), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y']) END
FROM (SELECT DISTINCT * FROM forecast_meta)
