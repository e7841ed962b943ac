-- uses: ordered_views
SELECT page AS from_page, next_page AS to_page, count(*) AS moves, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM ordered_views
WHERE page IS DISTINCT FROM next_page
GROUP BY page, next_page
