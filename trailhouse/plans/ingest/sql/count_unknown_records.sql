-- uses: decoded_records
SELECT record_type, count(*) AS records, count(DISTINCT partition_key) AS partition_keys,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM decoded_records
WHERE verdict = 'unknown'
GROUP BY ALL
