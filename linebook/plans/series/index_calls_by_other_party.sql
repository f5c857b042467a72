SELECT dnum || '_' || right(rowkey, 19) || '_' || pnum AS index_key, rowkey, date, length, type
FROM ($stored_calls)
WHERE pnum IS NOT NULL AND dnum <> ''
