-- uses: id_changes
WITH hubs AS (
    SELECT user_id, count(DISTINCT source) AS came_from, count(DISTINCT target) AS became,
           count(DISTINCT coalesce(source, target)) AS partners
    FROM (SELECT prev_user_id AS user_id, NULL AS source, new_user_id AS target FROM id_changes
          UNION ALL
          SELECT new_user_id, prev_user_id, NULL FROM id_changes)
    GROUP BY user_id
    HAVING became >= 2 OR partners >= 5
)
SELECT user_id, came_from, became, partners, count(event_time) AS events, count(DISTINCT user_agent) AS user_agents
FROM hubs LEFT JOIN stored_events USING (user_id)
GROUP BY ALL
