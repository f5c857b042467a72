SELECT pnum || '_' || (9223372036854775807 - epoch_ms(started::DATE - INTERVAL 8 HOUR)) AS rowkey,
       count(*) AS call_count,
       string_agg($packed_call, '' ORDER BY flat.rowkey DESC) AS payload_hex
FROM ($stored_calls) AS flat
WHERE pnum IS NOT NULL AND started IS NOT NULL AND dnum IS NOT NULL AND length IS NOT NULL AND type IS NOT NULL
GROUP BY 1
