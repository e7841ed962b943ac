-- uses: actions
SELECT seq, automatic_type AS event_type, host, path FROM actions WHERE automatic_type <> 'Pageview'
