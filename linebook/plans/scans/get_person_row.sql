SELECT rowkey, name, age
FROM phone_rows
WHERE rowkey = '123123' AND coalesce(name, age) IS NOT NULL
