WITH RECURSIVE keyed AS (
    SELECT *, pnum || '_' || (9223372036854775807 - epoch_ms(started - INTERVAL 8 HOUR)) AS right_key
    FROM ($stored_calls)
), claims AS (
    SELECT * FROM keyed
    WHERE right_key <> rowkey
    QUALIFY row_number() OVER (PARTITION BY right_key ORDER BY rowkey) = 1
), staying AS (
    SELECT rowkey FROM keyed ANTI JOIN claims USING (rowkey)
    UNION
    SELECT claims.rowkey FROM claims JOIN staying ON claims.right_key = staying.rowkey
), moved AS (
    SELECT * FROM claims ANTI JOIN staying USING (rowkey)
), cells AS (
    SELECT * FROM phone_rows ANTI JOIN moved USING (rowkey)
    UNION ALL BY NAME
    SELECT right_key AS rowkey, dnum, date, length, type FROM moved
    UNION ALL BY NAME
    SELECT rowkey, name, age, day_phone FROM phone_rows SEMI JOIN moved USING (rowkey)
    WHERE coalesce(name, age) IS NOT NULL OR day_phone IS NOT NULL
)
SELECT rowkey, max(name) AS name, max(age) AS age, max(dnum) AS dnum, max(date) AS date, max(length) AS length,
       max(type) AS type, max(octet_length(day_phone)) AS payload_bytes
FROM cells
GROUP BY rowkey
