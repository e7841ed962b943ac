-- uses: actions
SELECT seq, action, host, path, referrer FROM actions WHERE automatic_type = 'Pageview'
