SELECT rowkey,
       coalesce(line.name, people.name) AS name,
       coalesce(line.age, people.age) AS age,
       coalesce(line.height, people.height) AS height,
       pnum, note
FROM people FULL JOIN ($imported_people) AS line USING (rowkey)
