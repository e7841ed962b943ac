SELECT 'events' AS table_name, 0::BIGINT AS row_count
UNION ALL
SELECT 'identifies', count(*) FROM stored_identifies
