WITH judged AS (
    SELECT value,
           CASE WHEN rtrim(value, ',') = '' THEN 0 ELSE len(string_split(rtrim(value, ','), ',')) END::INT
               AS field_count,
           CASE WHEN field_count < 4 THEN 'too_few'
                WHEN field_count > 4 THEN 'too_many'
                WHEN starts_with(value, ',') THEN 'empty_key' END AS reason
    FROM people_lines
)
SELECT value, field_count, reason, count(*) AS occurrences
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
