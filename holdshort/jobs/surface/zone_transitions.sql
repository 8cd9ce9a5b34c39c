-- uses: track_states_reduce
WITH pairs AS (
    SELECT *, lag(locs) OVER (PARTITION BY f_id_sep ORDER BY t) AS was FROM track_states_reduce
), found AS (
    SELECT *, 'runway_out' AS transition, was AS tags, 'rwy_' AS prefix FROM pairs
    WHERE contains(was, 'rwy') AND NOT contains(locs, 'rwy') AND NOT contains(locs, 'air')
    UNION ALL
    SELECT *, 'runway_in', locs, 'rwy_' FROM pairs
    WHERE contains(locs, 'rwy') AND NOT contains(locs, 'air') AND (NOT contains(was, 'rwy') OR contains(was, 'air'))
    UNION ALL
    SELECT *, 'red_zone_in', locs, 'red_zone_' FROM pairs WHERE contains(locs, 'red_zone') > contains(was, 'red_zone')
    UNION ALL
    SELECT *, 'red_zone_out', was, 'red_zone_' FROM pairs WHERE contains(locs, 'red_zone') < contains(was, 'red_zone')
    UNION ALL
    SELECT *, 'air_in', NULL, NULL FROM pairs WHERE contains(locs, 'air') > contains(was, 'air')
)
SELECT f_id_sep, t, transition,
    [tag[len(prefix) + 1:] FOR tag IN string_split(tags, ',') IF starts_with(tag, prefix)][1] AS place, s_missed
FROM found
