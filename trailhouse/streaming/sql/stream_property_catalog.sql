-- uses: decoded_records
SELECT event_type, pair.key AS property, count(*) AS events,
       count(*) - count(pair.value ->> '$') AS null_values,
       count(*) FILTER (json_type(pair.value) NOT IN ('NULL', 'VARCHAR')) AS typed_values,
       min(server_event_time) AS first_seen, max(server_event_time) AS last_seen
FROM (SELECT data['event_type'] ->> '$' AS event_type, server_event_time, unnest(properties) AS pair
      FROM decoded_records
      WHERE verdict = 'event')
GROUP BY event_type, pair.key
