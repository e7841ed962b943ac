WITH days AS (
    SELECT table_name, @utc_day(event_time) AS event_day, count(*) AS row_count, count(ip_address) AS addresses
    FROM (SELECT 'events' AS table_name, event_time, ip_address FROM stored_events
          UNION ALL
          SELECT 'identifies', event_time, ip_address FROM stored_identifies)
    GROUP BY ALL
), aged AS (
    SELECT *, max(event_day) OVER () - event_day AS age FROM days
)
SELECT table_name, event_day,
       CASE WHEN age >= 60 THEN 'dropped' WHEN age >= 30 THEN 'masked' ELSE 'kept' END AS outcome,
       row_count AS rows_before, if(age < 60, row_count, 0) AS rows_after,
       if(age < 30, addresses, 0) AS rows_with_address
FROM aged
