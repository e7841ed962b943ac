-- The entries of a map whose keys are not base columns of the events table.
list_filter(map_entries($1), lambda entry: entry.key NOT IN (
    'event_time', 'event_type', 'user_id', 'session_id', 'client_event_time', 'server_event_time',
    'ip_address', 'host', 'path', 'referrer', 'user_agent'))
