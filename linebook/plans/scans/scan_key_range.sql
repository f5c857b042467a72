SELECT rowkey, name, age, height, pnum, note
FROM people
WHERE rowkey >= '1001' AND rowkey < '1003'
