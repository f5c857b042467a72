WITH batches AS (
    SELECT NULL AS seq, rowkey, calls FROM day_bundles
    UNION ALL
    SELECT DISTINCT seq, rowkey, calls FROM late_bundles
), bundles AS (
    SELECT rowkey, flatten(list(coalesce(calls, []) ORDER BY seq NULLS FIRST)) AS calls
    FROM batches
    GROUP BY rowkey
)
SELECT rowkey, position, dnum, date, length, type
FROM ($flattened_bundles)
