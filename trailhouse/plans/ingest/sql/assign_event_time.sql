-- uses: decoded_records
SELECT table_name, server_event_time AS event_time, client_event_time, @utc_day(server_event_time) AS event_day
FROM decoded_records
WHERE verdict IN ('event', 'identify')
