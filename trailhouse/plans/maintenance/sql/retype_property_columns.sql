-- uses: profile_properties
WITH cells AS (
    UNPIVOT stored_events
    ON COLUMNS(* EXCLUDE (event_time, event_type, user_id, session_id, client_event_time, server_event_time,
                          ip_address, host, path, referrer, user_agent))
    INTO NAME property VALUE sent
)
SELECT event_time, user_id, property, suggested_type AS property_type,
       CASE WHEN property_type = 'boolean' AND sent IN ('true', 'false') THEN sent = 'true' END AS boolean_value,
       CASE WHEN property_type = 'integer' AND regexp_full_match(sent, '-?[0-9]+')
            THEN try_cast(sent AS BIGINT) END AS integer_value,
       CASE WHEN property_type = 'decimal' AND regexp_full_match(sent, '-?[0-9]+(\.[0-9]{1,18}0*)?')
            THEN try_cast(sent AS DECIMAL(38, 18)) END AS decimal_value,
       CASE WHEN boolean_value IS NULL AND integer_value IS NULL AND decimal_value IS NULL THEN sent END AS text_value
FROM cells JOIN profile_properties USING (property)
