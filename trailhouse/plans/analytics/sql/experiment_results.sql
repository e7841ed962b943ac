WITH members AS (
    SELECT experiment, user_id, first(arm ORDER BY event_time, arm) AS arm, min(event_time) AS exposed_at
    FROM stored_events
    WHERE event_type = 'Experiment Viewed' AND user_id IS NOT NULL AND experiment IS NOT NULL AND arm IS NOT NULL
    GROUP BY experiment, user_id
), arms AS (
    SELECT experiment, arm, count(*) AS users,
           count(*) FILTER (EXISTS (
               FROM stored_events e
               WHERE e.user_id = m.user_id AND event_type = 'Form Submitted'
                 AND event_time > exposed_at AND event_time <= exposed_at + INTERVAL 24 HOUR
           )) AS converted
    FROM members m
    GROUP BY experiment, arm
), compared AS (
    SELECT a.*, a.converted / a.users AS rate, c.converted / c.users AS control_rate, c.users AS control_users,
           (a.converted + c.converted) / (a.users + c.users) AS pooled
    FROM arms a LEFT JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control' AND a.arm <> 'control'
)
SELECT experiment, arm, users, converted, rate,
       (rate - control_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / users + 1 / control_users)), 0) AS z_score
FROM compared
