SELECT pnum, (row_number() OVER (PARTITION BY pnum ORDER BY rowkey) - 1)::INT AS position,
       rowkey, dnum, date, length, type
FROM ($stored_calls)
WHERE pnum IS NOT NULL
QUALIFY position < 10
