-- uses: load_event_records
SELECT * FROM load_event_records
