WITH observations AS (
    SELECT user_id, property, event_time, max(sent) AS property_value
    FROM (UNPIVOT stored_events ON plan, campaign INTO NAME property VALUE sent)
    WHERE user_id IS NOT NULL AND sent <> ''
    GROUP BY ALL
), changes AS (
    FROM observations
    QUALIFY property_value IS DISTINCT FROM
        lag(property_value) OVER (PARTITION BY user_id, property ORDER BY event_time)
), versions AS (
    SELECT user_id, property, row_number() OVER series AS version, property_value, event_time AS valid_from,
           lead(event_time) OVER series AS valid_to
    FROM changes
    WINDOW series AS (PARTITION BY user_id, property ORDER BY event_time)
)
SELECT v.*, count(*) AS events
FROM versions v JOIN stored_events e
  ON e.user_id = v.user_id AND e.event_time >= valid_from AND e.event_time < coalesce(valid_to, 'infinity')
GROUP BY ALL
