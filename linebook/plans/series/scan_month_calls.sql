SELECT row_number() OVER (ORDER BY rowkey) - 1 AS position, rowkey, dnum, date, length, type
FROM phone_rows
WHERE rowkey >= '18600000007_9223370540608375807' AND rowkey < '18600000007_9223370543286775807'
  AND coalesce(dnum, date, length, type) IS NOT NULL
