-- An instant as UTC text, cut to milliseconds.
strftime(timezone('UTC', $1), '%Y-%m-%dT%H:%M:%S.%gZ')
