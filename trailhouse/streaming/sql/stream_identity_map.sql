-- uses: id_changes
SELECT prev_user_id, last(new_user_id ORDER BY event_time, new_user_id) AS new_user_id,
       max(event_time) AS identified_at, min(event_time) AS first_identified_at, count(*) AS links
FROM id_changes
GROUP BY prev_user_id
