-- uses: requested_rows
SELECT table_name, @utc_day(event_time) AS event_day, count(*) AS rows_before,
       count(*) FILTER (is_requested) AS rows_erased, count(*) FILTER (is_requested IS NOT TRUE) AS rows_after
FROM requested_rows
GROUP BY ALL
