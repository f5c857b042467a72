-- The fields of the greatest well-formed line of each key.
SELECT fields[1] AS rowkey, fields[2] AS name, fields[3] AS age, fields[4] AS height
FROM (SELECT value, string_split(rtrim(value, ','), ',') AS fields FROM people_lines)
WHERE len(fields) = 4 AND fields[1] <> ''
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY value DESC) = 1
