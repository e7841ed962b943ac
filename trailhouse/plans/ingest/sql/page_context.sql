-- uses: actions
SELECT seq, client_event_time, host, path FROM actions
