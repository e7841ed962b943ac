-- uses: request_outcomes
SELECT request_id, status, (accepted.reason IS NOT NULL)::BIGINT AS records, partition_key, record_type
FROM request_outcomes LEFT JOIN (FROM screened_requests WHERE reason = 'accepted') accepted USING (request_id)
