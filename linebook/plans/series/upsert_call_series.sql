SELECT rowkey, name, age,
       coalesce(put.dnum, phone_rows.dnum) AS dnum,
       coalesce(put.date, phone_rows.date) AS date,
       coalesce(put.length, phone_rows.length) AS length,
       coalesce(put.type, phone_rows.type) AS type,
       octet_length(day_phone) AS payload_bytes
FROM phone_rows FULL JOIN ($call_table) AS put USING (rowkey)
