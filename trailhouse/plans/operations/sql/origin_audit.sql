-- uses: screened_requests
WITH hosts AS (
    SELECT *, fields['host'] ->> '$' AS claimed,
           CASE WHEN regexp_matches(origin, '^https?://') THEN string_split(origin, '/')[3] END AS calling
    FROM screened_requests
)
SELECT origin, count(*) AS requests, count(*) FILTER (reason = 'preflight') AS preflights,
       count(*) FILTER (reason = 'accepted') AS accepted,
       count(*) FILTER (reason = 'accepted' AND @ascii_lower(claimed) <> @ascii_lower(calling)) AS claiming_other_host,
       count(DISTINCT source_ip) AS addresses
FROM hosts
GROUP BY origin
