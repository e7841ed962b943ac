-- Each logged action with its page, its properties and the ids in force; a null id is a minted one.
WITH parsed AS (
    SELECT *,
           list_transform(string_split(CASE action WHEN 'load' THEN cookie END, ';'),
                          lambda part: trim(part, E' \t\r\n')) AS cookies,
           CASE action WHEN 'track' THEN @strict_object(properties) END AS sent,
           regexp_extract(url, '^(https?)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)', ['scheme', 'host', 'path']) AS page
    FROM browser_activity
), own_ids AS (
    SELECT *,
           nullif(list_filter(cookies, lambda part: starts_with(part, 'userId='))[1][8:], '') AS cookie_user,
           nullif(list_filter(cookies, lambda part: starts_with(part, 'sessionId='))[1][11:], '') AS own_session,
           coalesce(cookie_user, CASE action WHEN 'identify' THEN nullif(new_user_id, '') END) AS own_user
    FROM parsed
)
SELECT *,
       last_value(own_user IGNORE NULLS) OVER so_far AS user_id,
       last_value(CASE WHEN own_user IS NOT NULL THEN action END IGNORE NULLS) OVER so_far AS user_set_by,
       lag(own_user IGNORE NULLS) OVER so_far AS prev_user_id,
       last_value(own_session IGNORE NULLS) OVER so_far AS session_id,
       @iso_text(client_time) AS client_event_time,
       CASE WHEN page.scheme <> '' THEN page.host END AS host,
       CASE WHEN page.scheme <> '' THEN coalesce(nullif(page.path, ''), '/') END AS path,
       CASE WHEN action IN ('load', 'popstate', 'hashchange') THEN 'Pageview'
            WHEN action = 'submit' THEN 'Form Submitted'
            WHEN action = 'focus' THEN 'Form Field Focused'
            WHEN action = 'blur' THEN 'Form Field Blurred' END AS automatic_type,
       list_filter(['client_event_time', 'event_type', 'path', 'properties', 'session_id', 'user_id'],
                   lambda name: map_contains(sent, name)) AS reserved
FROM own_ids
WINDOW so_far AS (PARTITION BY browser_id ORDER BY client_time, seq)
