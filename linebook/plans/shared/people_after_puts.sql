-- The person table with the last supplied value of each cell laid over it.
SELECT rowkey,
       coalesce(put.name, people.name) AS name,
       coalesce(put.age, people.age) AS age,
       coalesce(put.height, people.height) AS height,
       pnum, note, weight
FROM people
FULL JOIN (
    SELECT rowkey,
           arg_max(name, seq) FILTER (name IS NOT NULL) AS name,
           arg_max(age, seq) FILTER (age IS NOT NULL) AS age,
           arg_max(height, seq) FILTER (height IS NOT NULL) AS height,
           arg_max(weight, seq) FILTER (weight IS NOT NULL) AS weight
    FROM people_puts
    WHERE coalesce(name, age, height, weight) IS NOT NULL
    GROUP BY rowkey
) AS put USING (rowkey)
