SELECT *, count(*) OVER (PARTITION BY person_id) AS person_ids FROM @persons_of(stored_identifies)
