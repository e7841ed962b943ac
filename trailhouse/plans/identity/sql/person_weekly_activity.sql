-- uses: identity_components
WITH person_weeks AS (
    SELECT coalesce(person_id, user_id) AS person, @utc_week(event_time) AS week_start,
           count(DISTINCT user_id) AS ids
    FROM stored_events LEFT JOIN identity_components USING (user_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, sum(ids)::BIGINT AS active_ids, count(*) AS active_persons,
       count(*) FILTER (week_start = first_week) AS new_persons, count(*) FILTER (ids > 1) AS multi_id_persons
FROM (SELECT *, min(week_start) OVER (PARTITION BY person) AS first_week FROM person_weeks)
GROUP BY week_start
