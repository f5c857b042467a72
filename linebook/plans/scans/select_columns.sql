SELECT rowkey, name, age
FROM phone_rows
WHERE coalesce(name, age) IS NOT NULL
