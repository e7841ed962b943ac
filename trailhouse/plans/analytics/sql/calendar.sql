-- Every day from the first to the last of the stored events, with the Monday of its week.
SELECT day::DATE AS event_day, date_trunc('week', day)::DATE AS week_start
FROM (SELECT unnest(generate_series(min(@utc_day(event_time)), max(@utc_day(event_time)), INTERVAL 1 DAY)) AS day
      FROM stored_events)
