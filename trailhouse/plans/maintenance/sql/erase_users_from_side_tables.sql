-- uses: decoded_records
WITH listed AS (
    SELECT user_id FROM erasure_requests WHERE user_id <> ''
), sign_ins AS (
    SELECT session_id, prev_user_id AS user_id FROM stored_identifies WHERE new_user_id IN (FROM listed)
), bad_records AS (
    SELECT sequence_number, partition_key, data['user_id'] ->> '$' AS user_id, data['session_id'] ->> '$' AS session_id,
           data['prev_user_id'] ->> '$' AS prev_user_id, data['new_user_id'] ->> '$' AS new_user_id
    FROM decoded_records
    WHERE verdict NOT IN ('event', 'identify', 'unknown')
), remaining_identifies AS (
    FROM stored_identifies i WHERE NOT EXISTS (FROM listed l WHERE l.user_id IN (i.prev_user_id, i.new_user_id))
)
SELECT 'quarantine' AS table_name, sequence_number::VARCHAR AS entry, NULL::BIGINT AS events, NULL::VARCHAR AS person_id
FROM bad_records r ANTI JOIN sign_ins USING (session_id, user_id)
WHERE NOT EXISTS (FROM listed l WHERE l.user_id IN (r.partition_key, r.user_id, r.prev_user_id, r.new_user_id))
UNION ALL
SELECT 'profiles', user_id, count(*), NULL
FROM stored_events ANTI JOIN listed USING (user_id) ANTI JOIN sign_ins USING (session_id, user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT 'persons', user_id, NULL, person_id FROM @persons_of(remaining_identifies)
