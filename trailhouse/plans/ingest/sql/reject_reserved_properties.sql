-- uses: actions
SELECT seq, browser_id, event_type, array_to_string(reserved, ',') AS reserved_keys, properties
FROM actions
WHERE len(reserved) > 0
