SELECT rowkey, dnum, date, length, type
FROM ($call_table)
