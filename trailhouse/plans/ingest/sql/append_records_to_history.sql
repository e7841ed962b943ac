-- uses: decoded_records, stored_columns
WITH added AS (
    SELECT server_event_time, map_concat(data, MAP {'event_time': data['server_event_time']}) AS data
    FROM decoded_records
    WHERE verdict = 'event'
), usage AS (
    SELECT column_name, false AS is_new, filled_rows, first_time FROM stored_columns
    UNION ALL
    SELECT pair.key, true, count(pair.value ->> '$'),
           min(server_event_time) FILTER ((pair.value ->> '$') IS NOT NULL)
    FROM (SELECT server_event_time, unnest(map_entries(data)) AS pair FROM added)
    GROUP BY pair.key
)
SELECT column_name, bool_and(is_new) AS is_new, sum(filled_rows)::BIGINT AS filled_rows,
       ((SELECT count(*) FROM stored_events) + (SELECT count(*) FROM added) - sum(filled_rows))::BIGINT AS null_rows,
       min(first_time) AS first_time
FROM usage
GROUP BY column_name
