WITH parsed AS (
    SELECT *, @strict_object(props) AS sent FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), kept AS (
    SELECT *, list_filter(@custom_entries(sent), lambda pair: pair.key <> 'legacy_event_id') AS properties
    FROM parsed
)
SELECT event_id::VARCHAR AS legacy_event_id, timezone('UTC', date_trunc('millisecond', ts)) AS event_time,
       if(event_type = 'view', 'Pageview', event_type) AS event_type, user_id::VARCHAR AS user_id,
       @joined_pairs(properties) AS props
FROM kept
