-- One row per stored event and property column, null values included.
SELECT event_type, user_id, cell.key AS property, cell.value ->> '$' AS property_value
FROM (SELECT event_type, user_id, unnest(@custom_entries(cells)) AS cell
      FROM (SELECT *, to_json(stored_events)::MAP(VARCHAR, JSON) AS cells FROM stored_events))
