-- uses: screened_requests
SELECT request_id, method, route, coalesce(unrouted, record_type) AS routed_to FROM screened_requests
