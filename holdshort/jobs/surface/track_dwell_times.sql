-- uses: track_states_reduce
WITH lasting AS (
    SELECT f_id_sep, date_diff('second', t, lead(t) OVER (PARTITION BY f_id_sep ORDER BY t)) AS seconds,
        list_distinct(list_concat(
            string_split(nullif(locs, ''), ','),
            [q || '_queue' FOR q IN string_split(nullif(queue, ''), ',')],
            if(contains(string_split(locs, ','), 'ramp') AND NOT contains(locs, 'red_zone'), ['xramp'], []))) AS labels
    FROM track_states_reduce
)
SELECT f_id_sep, label, sum(seconds)::BIGINT AS dwell_seconds
FROM (SELECT *, unnest(labels) AS label FROM lasting WHERE seconds IS NOT NULL)
GROUP BY ALL
