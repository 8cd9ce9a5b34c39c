SELECT designator, description, wtc
FROM aircraft_types
WHERE designator IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY designator)
