-- uses: property_cells
WITH profiles AS (
    SELECT property, count(property_value) AS filled, count(*) FILTER (property_value = '') AS empty_values,
           count(DISTINCT property_value) AS distinct_values,
           count(*) FILTER (regexp_full_match(property_value, '-?[0-9]+')) AS integers,
           count(*) FILTER (regexp_full_match(property_value, '-?[0-9]+\.[0-9]+')) AS decimals,
           count(*) FILTER (property_value IN ('true', 'false')) AS booleans,
           max(length(property_value))::INTEGER AS max_length
    FROM (SELECT column_name AS property FROM (DESCRIBE stored_events) OFFSET 11)
    LEFT JOIN property_cells USING (property)
    GROUP BY property
)
SELECT *, CASE WHEN filled = empty_values THEN 'string'
               WHEN booleans >= 0.95 * (filled - empty_values) THEN 'boolean'
               WHEN integers >= 0.95 * (filled - empty_values) THEN 'integer'
               WHEN integers + decimals >= 0.95 * (filled - empty_values) THEN 'decimal'
               ELSE 'string' END AS suggested_type
FROM profiles
