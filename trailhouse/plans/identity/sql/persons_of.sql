-- From a table of identifies: each linked id with the smallest id that it is connected to.
WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([prev_user_id, new_user_id]) AS near, unnest([new_user_id, prev_user_id]) AS far
    FROM $1
    WHERE prev_user_id <> '' AND new_user_id <> ''
), reached AS (
    SELECT near AS user_id, near AS origin FROM edges
    UNION
    SELECT far, origin FROM reached JOIN edges ON near = user_id WHERE origin < far
)
SELECT user_id, min(origin) AS person_id FROM reached GROUP BY user_id
