-- uses: ordered_views
WITH conversions AS (
    SELECT session_id, min(event_time) AS converted_at
    FROM stored_events
    WHERE event_type = 'Signed Up' AND session_id IS NOT NULL
    GROUP BY session_id
), journeys AS (
    SELECT list(page ORDER BY place) FILTER (
               event_time < converted_at AND (page IS DISTINCT FROM next_page OR next_time >= converted_at)
           ) AS pages
    FROM conversions LEFT JOIN ordered_views USING (session_id)
    GROUP BY session_id
)
SELECT coalesce(array_to_string(pages[greatest(len(pages) - 3, 1):], ' > '), '') AS journey,
       count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share
FROM journeys
GROUP BY 1
