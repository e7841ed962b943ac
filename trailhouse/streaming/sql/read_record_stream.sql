SELECT * FROM stream_records
