WITH resent AS (
    SELECT rowkey, seq AS source_seq, calls FROM late_bundles
    WHERE calls IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY seq DESC) = 1
), bundles AS (
    SELECT * FROM resent
    UNION ALL
    SELECT rowkey, NULL, calls FROM day_bundles ANTI JOIN resent USING (rowkey)
)
SELECT rowkey, position, source_seq, dnum, date, length, type
FROM ($flattened_bundles)
