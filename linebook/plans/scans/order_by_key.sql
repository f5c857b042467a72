SELECT row_number() OVER (ORDER BY rowkey) - 1 AS position, rowkey, dnum, date, length, type
FROM phone_rows
