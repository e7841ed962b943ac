-- uses: identity_components
WITH by_person AS (
    SELECT coalesce(person_id, user_id) AS subject, event_type, event_time
    FROM stored_events LEFT JOIN identity_components USING (user_id)
)
SELECT step, event_type, subjects AS persons,
       subjects / nullif(first(subjects) OVER (ORDER BY step), 0) AS share_of_first
FROM @purchase_runs(by_person)
