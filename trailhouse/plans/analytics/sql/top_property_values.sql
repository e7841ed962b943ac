-- uses: property_cells
SELECT event_type, property,
       (row_number() OVER (same_property ORDER BY count(*) DESC, property_value))::INTEGER AS value_rank,
       property_value, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER same_property AS share
FROM property_cells
WHERE property_value IS NOT NULL
GROUP BY event_type, property, property_value
WINDOW same_property AS (PARTITION BY event_type, property)
QUALIFY value_rank <= 10
