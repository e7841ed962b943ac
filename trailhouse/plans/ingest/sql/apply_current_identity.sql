-- uses: actions
SELECT seq, browser_id, action, user_id FROM actions WHERE user_set_by = 'identify'
