WITH contacts AS (
    SELECT pnum, dnum, count(*) AS calls, coalesce(sum(talk), 0)::BIGINT AS total_length, max(date) AS last_date
    FROM ($used_calls)
    WHERE dnum <> ''
    GROUP BY ALL
)
SELECT pnum, row_number() OVER (PARTITION BY pnum ORDER BY calls DESC, total_length DESC, dnum)::INT AS place,
       dnum, calls, total_length, last_date
FROM contacts
QUALIFY place <= 3
