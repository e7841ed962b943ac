-- uses: identity_components, load_identify_records
WITH all_links AS (
    FROM stored_identifies UNION ALL FROM load_identify_records
)
SELECT user_id, earlier.person_id AS old_person_id, merged.person_id,
       CASE WHEN earlier.person_id IS NULL THEN 'added'
            WHEN earlier.person_id <> merged.person_id THEN 'moved'
            ELSE 'same' END AS change_kind
FROM @persons_of(all_links) merged LEFT JOIN identity_components earlier USING (user_id)
