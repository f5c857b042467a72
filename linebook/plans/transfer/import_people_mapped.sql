SELECT line.rowkey, line.name, line.name AS age, line.age AS height
FROM ($imported_people) AS line
