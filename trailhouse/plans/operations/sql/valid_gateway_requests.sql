-- Each logged request once, if it has a real time and a three-digit status.
WITH rewritten AS (
    SELECT DISTINCT *, strftime(try_strptime(request_time[:11], '%d/%b/%Y'), '%Y-%m-%d') || 'T'
               || request_time[13:20] || request_time[22:24] || ':' || request_time[25:] AS iso
    FROM gateway_log
    WHERE regexp_full_match(request_time, '\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
      AND regexp_full_match(status, '\d{3}')
)
SELECT * REPLACE (status::INTEGER AS status), @iso_time(iso) AS received_at
FROM rewritten
WHERE received_at IS NOT NULL
