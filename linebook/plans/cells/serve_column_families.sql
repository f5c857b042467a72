WITH stored AS (
    SELECT rowkey, CASE WHEN qualifier IN ('pnum', 'note') THEN 'cf2' ELSE 'cf1' END AS family, qualifier, value
    FROM people UNPIVOT (value FOR qualifier IN (name, age, height, pnum, note))
), written AS (
    SELECT rowkey, family, qualifier, arg_max(value, seq) AS value
    FROM cell_log
    WHERE value IS NOT NULL
    GROUP BY rowkey, family, qualifier
)
SELECT rowkey, family, qualifier, coalesce(written.value, stored.value) AS value
FROM stored FULL JOIN written USING (rowkey, family, qualifier)
WHERE family = 'cf2' OR family = 'cf1' AND rowkey IN (SELECT rowkey FROM get_requests)
