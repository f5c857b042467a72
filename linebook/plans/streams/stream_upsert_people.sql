SELECT rowkey, name, age, height, pnum, note, weight
FROM ($people_after_puts)
