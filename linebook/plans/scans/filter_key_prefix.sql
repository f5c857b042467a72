SELECT rowkey, name, age, dnum, date, length, type, octet_length(day_phone) AS payload_bytes
FROM phone_rows
WHERE starts_with(rowkey, '18600000007')
