-- uses: decoded_records
WITH loadable AS (
    SELECT table_name, arrived_at, @utc_day(server_event_time) AS event_day, @utc_day(arrived_at) AS arrival_day
    FROM decoded_records
    WHERE verdict IN ('event', 'identify')
)
SELECT table_name, event_day, count(*) AS records, count(*) FILTER (arrival_day > event_day) AS late_records,
       greatest(max(arrival_day) - event_day, 0)::INTEGER AS most_days_late, max(arrived_at) AS last_arrival
FROM loadable
GROUP BY table_name, event_day
