SELECT rowkey,
       coalesce(people.name, '') AS name,
       coalesce(people.age, '') AS age,
       coalesce(people.height, '') AS height,
       people_replica.note
FROM people LEFT JOIN people_replica USING (rowkey)
UNION ALL
SELECT rowkey, name, age, height, note FROM people_replica ANTI JOIN people USING (rowkey)
