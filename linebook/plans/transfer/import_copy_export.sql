SELECT name || ',' || age || ',' || height AS value
FROM ($imported_people)
