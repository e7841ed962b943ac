-- The UTC date of an instant.
timezone('UTC', $1)::DATE
