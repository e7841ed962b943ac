-- uses: decoded_records
SELECT sequence_number, table_name, server_event_time AS event_time,
       data[if(record_type = 'event', 'user_id', 'prev_user_id')] ->> '$' AS user_id, sent_client_time
FROM decoded_records
WHERE verdict = 'bad_client_time'
