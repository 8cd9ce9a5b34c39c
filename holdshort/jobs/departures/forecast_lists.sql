-- The distinct lists of the twenty known row codes.
SELECT DISTINCT forecast_id, row_code, string_split(data_text, ' ') AS entries
FROM forecast_values
WHERE data_text IS NOT NULL AND row_code IN (
    1005, 1006, 2001, 2003, 2004, 2005, 2011, 3001, 3002, 3011, 3012, 3021,
    4001, 4011, 5001, 5002, 5011, 5021, 5031, 6001)
