SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
       first(campaign ORDER BY event_time, campaign) FILTER (campaign <> '') AS first_campaign,
       first(plan ORDER BY event_time DESC, plan DESC) FILTER (plan <> '') AS latest_plan
FROM stored_events
WHERE user_id IS NOT NULL
GROUP BY user_id
