-- uses: actions
SELECT seq, pair.key AS property, pair.value ->> '$' AS property_value
FROM (SELECT seq, unnest(map_entries(sent)) AS pair FROM actions)
