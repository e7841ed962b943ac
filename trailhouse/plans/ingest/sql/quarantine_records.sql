-- uses: decoded_records
SELECT sequence_number, partition_key, verdict AS reason, payload
FROM decoded_records
WHERE verdict NOT IN ('event', 'identify', 'unknown')
