WITH marked AS (
    SELECT *, started > lag(started) OVER (PARTITION BY pnum ORDER BY started) + INTERVAL 30 MINUTE AS opens
    FROM ($used_calls)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pnum ORDER BY started) AS session_no FROM marked
)
SELECT pnum, min(date) AS first_date, max(date) AS last_date, count(*) AS calls,
       coalesce(sum(talk), 0)::BIGINT AS total_length
FROM numbered
GROUP BY pnum, session_no
