SELECT day_key AS rowkey, (row_number() OVER (PARTITION BY day_key ORDER BY seq) - 1)::INT AS position,
       dnum, date, length, type
FROM ($used_calls)
