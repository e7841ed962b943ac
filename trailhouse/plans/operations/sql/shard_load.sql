WITH counted AS (
    SELECT shard_id, @utc_day(arrived_at) AS arrival_day, date_trunc('minute', arrived_at) AS minute,
           partition_key, length(payload) AS chars,
           count(*) OVER (PARTITION BY shard_id, minute) AS in_minute,
           count(*) OVER (PARTITION BY shard_id, arrival_day, partition_key) AS of_key
    FROM stream_records
)
SELECT shard_id, arrival_day, count(*) AS records, sum(chars)::BIGINT AS payload_chars,
       first(minute ORDER BY in_minute DESC, minute) AS peak_minute, max(in_minute) AS peak_records,
       max(in_minute) / 10000 AS peak_load, first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
       max(of_key) / count(*) AS top_key_share
FROM counted
GROUP BY shard_id, arrival_day
