SELECT rowkey, dnum, date, length, type, type IS NOT NULL AS matched
FROM phone_rows
WHERE coalesce(dnum, date, length, type) IS NOT NULL AND coalesce(type, '1') = '1'
