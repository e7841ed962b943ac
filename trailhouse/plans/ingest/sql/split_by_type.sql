-- uses: decoded_records
SELECT shard_id, verdict, count(*) AS records FROM decoded_records GROUP BY ALL
