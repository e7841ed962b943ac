-- The members of one strict JSON object as a map of JSON values, a repeated key's last winning; else null.
CASE WHEN json_valid($1)
      AND regexp_matches($1, '^[ \t\r\n]*\{')
      AND NOT regexp_matches(regexp_replace($1, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
     THEN map_from_entries(list_transform(list_distinct(json_keys($1)), lambda name: (
         name, json_extract($1, '$.*')[-list_position(list_reverse(json_keys($1)), name)])))
END
