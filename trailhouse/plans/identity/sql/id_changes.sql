-- The identifies that link two different ids.
SELECT * FROM stored_identifies WHERE prev_user_id <> '' AND new_user_id <> '' AND prev_user_id <> new_user_id
