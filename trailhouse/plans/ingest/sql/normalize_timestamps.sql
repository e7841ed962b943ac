-- uses: decoded_records
SELECT sequence_number, sent_server_time, server_event_time, sent_client_time, client_event_time
FROM decoded_records
WHERE data IS NOT NULL
