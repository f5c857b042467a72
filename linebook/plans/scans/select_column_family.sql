SELECT rowkey, pnum, note
FROM people
WHERE coalesce(pnum, note) IS NOT NULL
