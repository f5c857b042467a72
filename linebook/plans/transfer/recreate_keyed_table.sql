SELECT rowkey, name, age
FROM people
WHERE coalesce(name, age) IS NOT NULL
