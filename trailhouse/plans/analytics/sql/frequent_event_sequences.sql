WITH RECURSIVE typed AS (
    SELECT session_id, event_type, event_time FROM stored_events WHERE session_id IS NOT NULL AND event_type <> ''
), matches AS (
    SELECT session_id, [event_type] AS types, min(event_time) AS ended_at FROM typed GROUP BY ALL
    UNION ALL
    SELECT session_id, list_append(types, event_type), min(event_time)
    FROM (FROM matches
          QUALIFY 100 * count(*) OVER (PARTITION BY types) >= (SELECT count(DISTINCT session_id) FROM typed))
    JOIN typed USING (session_id)
    WHERE event_time > ended_at AND len(types) < 4
    GROUP BY session_id, types, event_type
)
SELECT array_to_string(types, ' > ') AS pattern, len(types)::INTEGER AS pattern_length, count(*) AS sessions,
       count(*) / (SELECT count(DISTINCT session_id) FROM typed) AS support
FROM matches
WHERE len(types) >= 2
GROUP BY types
HAVING 100 * count(*) >= (SELECT count(DISTINCT session_id) FROM typed)
