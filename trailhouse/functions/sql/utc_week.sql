-- The Monday of an instant's UTC week.
date_trunc('week', timezone('UTC', $1))::DATE
