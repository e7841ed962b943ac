-- The start of an instant's UTC hour.
timezone('UTC', date_trunc('hour', timezone('UTC', $1)))
