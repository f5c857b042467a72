WITH written AS (
    SELECT coalesce(name, 'null') || ',' || coalesce(age, 'null') || ',' || coalesce(height, 'null') || chr(10)
        AS text
    FROM people
)
SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')[:-2]) AS value
FROM written
