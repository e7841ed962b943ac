-- The instant that an ISO text names, UTC unless it says otherwise; else null.
CASE WHEN $1 NOT LIKE '0000%' AND regexp_full_match($1,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
THEN timezone('UTC',
    try_cast(left(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP)
    - coalesce(try_cast(regexp_extract($1, '\+(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
    + coalesce(try_cast(regexp_extract($1, '-(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR))
END
