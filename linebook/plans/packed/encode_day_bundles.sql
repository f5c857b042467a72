WITH calls AS (
    SELECT rowkey, position, call.dnum, call.date, call.length, call.type
    FROM (SELECT rowkey, unnest(range(len(calls))) AS position, unnest(calls) AS call FROM day_bundles)
), encoded AS (
    SELECT rowkey, string_agg($packed_call, '' ORDER BY position) AS payload,
           bool_or(dnum || date || length || type IS NULL) AS incomplete
    FROM calls
    GROUP BY rowkey
)
SELECT rowkey, CASE WHEN incomplete THEN NULL ELSE coalesce(payload, '') END AS payload_hex
FROM day_bundles LEFT JOIN encoded USING (rowkey)
