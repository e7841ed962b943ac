-- uses: load_event_records
SELECT @utc_day(event_time) AS event_day, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       bool_or(bool_or(is_new)) OVER (PARTITION BY event_day) AS refreshed
FROM (SELECT event_time, event_type, user_id, false AS is_new FROM stored_events
      UNION ALL
      SELECT event_time, event_type, user_id, true FROM load_event_records)
GROUP BY event_day, event_type
