SELECT row_number() OVER (ORDER BY right(rowkey, 19), pnum) - 1 AS position, pnum, rowkey, date, length, type
FROM ($stored_calls)
WHERE pnum IS NOT NULL AND dnum = '17700000100'
