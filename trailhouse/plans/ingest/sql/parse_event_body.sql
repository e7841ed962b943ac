-- uses: screened_requests
SELECT request_id, fields IS NOT NULL AS is_object, @joined_pairs(entries) AS members
FROM (SELECT *, map_entries(fields) AS entries FROM screened_requests WHERE unrouted IS NULL)
