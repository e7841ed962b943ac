-- uses: decoded_records
SELECT sequence_number, record_type, verdict, @joined_pairs(entries) AS members
FROM (SELECT *, map_entries(data) AS entries FROM decoded_records)
