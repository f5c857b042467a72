SELECT rowkey, CASE WHEN qualifier IN ('pnum', 'note') THEN 'cf2' ELSE 'cf1' END AS family, qualifier, value
FROM people UNPIVOT (value FOR qualifier IN (name, age, height, pnum, note))
