SELECT rowkey, name, age, height
FROM ($imported_people)
