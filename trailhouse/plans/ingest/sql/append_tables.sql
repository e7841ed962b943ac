-- uses: decoded_records
SELECT table_name, count(*) AS row_count, count(DISTINCT data['session_id'] ->> '$') AS sessions
FROM decoded_records
WHERE verdict IN ('event', 'identify')
GROUP BY ALL
