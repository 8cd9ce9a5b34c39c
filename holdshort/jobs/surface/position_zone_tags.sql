-- uses: tagged_reports
SELECT t, f_id, coalesce(array_to_string(tags, ','), '') AS locs,
    coalesce(array_to_string(holding, ','), '') AS own_queue
FROM tagged_reports
