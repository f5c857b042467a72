SELECT day_key AS rowkey, count(*) AS call_count, string_agg($packed_call, '' ORDER BY seq) AS payload_hex
FROM ($used_calls)
WHERE dnum IS NOT NULL AND length IS NOT NULL AND type IS NOT NULL
GROUP BY day_key
