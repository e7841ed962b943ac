-- uses: clock_skew_by_session
SELECT event_time, event_type, user_id, session_id, client_event_time,
       client_event_time + to_microseconds(round(coalesce(median_offset_ms, 0) * 1000)::BIGINT) AS corrected_time
FROM stored_events LEFT JOIN clock_skew_by_session USING (session_id)
