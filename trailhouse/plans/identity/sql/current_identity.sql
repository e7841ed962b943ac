-- uses: id_changes
WITH RECURSIVE successors AS (
    SELECT prev_user_id AS head, last(new_user_id ORDER BY event_time, new_user_id) AS successor
    FROM id_changes
    GROUP BY prev_user_id
), walks AS (
    SELECT user_id, user_id AS head, []::VARCHAR[] AS trail
    FROM (SELECT DISTINCT unnest([prev_user_id, new_user_id]) AS user_id FROM id_changes)
    UNION ALL
    SELECT user_id, successor, list_append(trail, head)
    FROM walks JOIN successors USING (head)
    WHERE NOT list_contains(trail, head)
), ends AS (
    SELECT *, list_contains(trail, head) AS in_loop
    FROM walks
    QUALIFY len(trail) = max(len(trail)) OVER (PARTITION BY user_id)
)
SELECT user_id, if(in_loop, list_min(trail[list_position(trail, head):]), head) AS current_id,
       CASE WHEN NOT in_loop THEN len(trail)::INTEGER END AS hops, in_loop
FROM ends
