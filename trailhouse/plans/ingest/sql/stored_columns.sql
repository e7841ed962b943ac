-- How full each column of the stored events is.
WITH cells AS (
    FROM (SELECT event_time AS row_time, COLUMNS(*) IS NOT NULL FROM stored_events)
    UNPIVOT (is_filled FOR column_name IN (COLUMNS(* EXCLUDE (row_time))))
)
SELECT column_name, count(*) FILTER (is_filled) AS filled_rows, min(row_time) FILTER (is_filled) AS first_time
FROM (SELECT column_name FROM (DESCRIBE stored_events)) LEFT JOIN cells USING (column_name)
GROUP BY ALL
