WITH holders AS (
    SELECT pnum, CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN age::INT END AS years
    FROM people
    QUALIFY row_number() OVER (PARTITION BY pnum ORDER BY rowkey) = 1
)
SELECT CASE WHEN years <= 120 THEN years // 10 * 10 ELSE -1 END AS age_band,
       count(DISTINCT pnum) AS subscribers, count(*) AS calls, coalesce(sum(talk), 0)::BIGINT AS total_length
FROM ($used_calls) LEFT JOIN holders USING (pnum)
GROUP BY ALL
