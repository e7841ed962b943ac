-- Each stream record with its data, its times and the loader's verdict.
WITH texts AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AND length(payload) % 4 = 0
                   THEN try(decode(from_base64(payload))) END AS json_text
    FROM stream_records
), envelopes AS MATERIALIZED (
    SELECT *, @strict_object(json_text) AS envelope FROM texts
), opened AS MATERIALIZED (
    SELECT *, envelope['type'] ->> '$' AS record_type, @strict_object(envelope['data']) AS data FROM envelopes
), sent AS (
    SELECT *, data['server_event_time'] ->> '$' AS sent_server_time,
           data['client_event_time'] ->> '$' AS sent_client_time
    FROM opened
), timed AS (
    SELECT *, @iso_time(sent_server_time) AS server_event_time, @iso_time(sent_client_time) AS client_event_time
    FROM sent
)
SELECT *, if(record_type = 'event', 'events', 'identifies') AS table_name, @custom_entries(data) AS properties,
       CASE WHEN envelope IS NULL THEN 'undecodable'
            WHEN NOT map_contains(envelope, 'type') THEN 'no_type'
            WHEN record_type IS NULL OR record_type NOT IN ('event', 'identify') THEN 'unknown'
            WHEN data IS NULL THEN 'no_data'
            WHEN server_event_time IS NULL THEN 'bad_server_time'
            WHEN client_event_time IS NULL THEN 'bad_client_time'
            ELSE record_type END AS verdict
FROM timed
