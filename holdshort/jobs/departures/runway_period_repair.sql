WITH repaired AS (
    SELECT row_id, make_timestamp(epoch_us(t_start)) AS start,
        trim(replace(replace(period_text, '--', '-'), '=', '-'), ' -') AS p
    FROM runway_forms
), lengths AS (
    SELECT *, CASE
        WHEN regexp_full_match(p, '[012][0-9][0-5][0-9]-UFN') THEN 1439
        WHEN regexp_full_match(p, '[012][0-9][0-5][0-9]-?[012][0-9][0-5][0-9]')
            THEN (p[-4:-3]::INT - p[1:2]::INT) * 60 + p[-2:]::INT - p[3:4]::INT
        END AS minutes
    FROM repaired
)
SELECT row_id, if(minutes < 0, minutes + 1440, minutes) AS period_minutes,
    start + to_minutes(period_minutes) AS valid_to
FROM lengths
