-- uses: load_event_records, load_identify_records
SELECT 'events' AS table_name, event_time, user_id, session_id, props FROM load_event_records
UNION ALL
SELECT 'identifies', event_time, prev_user_id, session_id, '' FROM load_identify_records
