WITH days AS (
    SELECT pnum, date[:8] AS day, count(*) AS calls, sum(4 * strlen(rowkey)) AS key_bytes,
           sum(strlen(dnum || date || length || type)) AS value_bytes, sum(len($packed_call) // 2) AS packed_bytes
    FROM ($stored_calls)
    WHERE pnum IS NOT NULL AND started IS NOT NULL AND dnum || length || type IS NOT NULL
    GROUP BY ALL
)
SELECT day[:6] AS month, sum(calls)::BIGINT AS calls, count(*) AS bundles,
       sum(key_bytes)::BIGINT AS flat_key_bytes, sum(value_bytes)::BIGINT AS flat_value_bytes,
       sum(strlen(pnum) + 20)::BIGINT AS packed_key_bytes, sum(packed_bytes)::BIGINT AS packed_value_bytes
FROM days
GROUP BY ALL
