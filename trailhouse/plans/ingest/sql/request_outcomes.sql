-- uses: screened_requests
SELECT request_id,
       CASE WHEN reason IN ('accepted', 'preflight') THEN 200
            WHEN reason IN ('bad_method', 'bad_route', 'bad_body') THEN 400
            ELSE 500 END AS status,
       CASE WHEN reason = 'accepted' THEN 'Ok'
            WHEN status = 400 THEN 'Bad Request'
            WHEN reason = 'bad_key' THEN 'Kinesis error' END AS message,
       reason
FROM screened_requests
