-- uses: runway_period_repair
WITH forms AS (
    SELECT make_timestamp(epoch_us(form_timestamp)) AS t_publish, make_timestamp(epoch_us(t_start)) AS valid_from,
        valid_to, wfs_id, coalesce(COLUMNS('^[pa][lt]r[12]$'), '-'), mas_datetime, row_id
    FROM runway_forms JOIN runway_period_repair USING (row_id)
    WHERE form_timestamp IS NOT NULL AND valid_to IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY
        wfs_id NULLS LAST,
        len([s FOR s IN [plr1, plr2, ptr1, ptr2, alr1, alr2, atr1, atr2] IF s = '-']),
        mas_datetime NULLS LAST,
        row_id) AS place
    FROM forms
)
SELECT * EXCLUDE (mas_datetime, row_id, place)
FROM (SELECT * FROM ordered QUALIFY place = min(place) OVER (PARTITION BY t_publish, valid_from))
QUALIFY place = min(place) OVER (PARTITION BY t_publish, valid_to)
