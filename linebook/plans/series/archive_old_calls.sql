SELECT rowkey,
       CASE WHEN regexp_full_match(rowkey, '(?s).+_[0-9]{19}') AND right(rowkey, 19) > '9223370543286775807'
            THEN 'archive' ELSE 'live' END AS store,
       name, age, dnum, date, length, type, octet_length(day_phone) AS payload_bytes
FROM phone_rows
