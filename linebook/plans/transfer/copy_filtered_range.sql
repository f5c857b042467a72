WITH chosen AS (
    SELECT * FROM people WHERE rowkey >= '1001' AND rowkey < '1003' AND coalesce(age, '30') = '30'
)
SELECT rowkey,
       coalesce(chosen.name, '') AS name,
       coalesce(chosen.age, '') AS age,
       coalesce(chosen.height, '') AS height,
       people_replica.note,
       true AS copied
FROM chosen LEFT JOIN people_replica USING (rowkey)
UNION ALL
SELECT rowkey, name, age, height, note, false FROM people_replica ANTI JOIN chosen USING (rowkey)
