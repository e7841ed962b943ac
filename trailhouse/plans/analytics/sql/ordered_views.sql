-- Each page view with its place in the session, and the page and time of the next.
SELECT session_id, event_time, host || path AS page, row_number() OVER viewing AS place,
       lead(host || path) OVER viewing AS next_page, lead(event_time) OVER viewing AS next_time
FROM stored_events
WHERE event_type = 'Pageview' AND session_id IS NOT NULL AND host IS NOT NULL AND path IS NOT NULL
WINDOW viewing AS (PARTITION BY session_id ORDER BY event_time, host || path)
