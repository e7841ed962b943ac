-- uses: decoded_records, stored_columns
WITH new_keys AS (
    SELECT pair.key AS column_name, count(*) AS events, count(pair.value ->> '$') AS filled,
           min(sequence_number) AS first_sequence_number
    FROM (SELECT sequence_number, unnest(map_entries(data)) AS pair FROM decoded_records WHERE verdict = 'event')
    WHERE pair.key NOT IN (SELECT column_name FROM stored_columns)
    GROUP BY ALL
), all_names AS (
    SELECT column_name AS other FROM new_keys UNION SELECT column_name FROM stored_columns
)
SELECT *, (SELECT count(*) > 1 FROM all_names WHERE @ascii_lower(other) = @ascii_lower(column_name)) AS case_clash
FROM new_keys
