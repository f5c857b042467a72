WITH cells AS (
    SELECT rowkey,
           unnest(['name', 'age', 'dnum', 'date', 'length', 'type', 'day_phone']) AS qualifier,
           unnest([encode(name), encode(age), encode(dnum), encode(date), encode(length), encode(type), day_phone])
               AS value
    FROM phone_rows
)
SELECT qualifier, count(value) AS present, count(rowkey) - count(value) AS absent,
       count(*) FILTER (octet_length(value) = 0) AS empty, count(DISTINCT value) AS distinct_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       coalesce(max(octet_length(value)), 0) AS max_bytes
FROM (SELECT unnest(['name', 'age', 'dnum', 'date', 'length', 'type', 'day_phone']) AS qualifier)
LEFT JOIN cells USING (qualifier)
GROUP BY qualifier
