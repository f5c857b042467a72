WITH billed AS (
    SELECT seq, pnum, left(date, 6) AS month, date, (talk + 59) // 60 AS minutes
    FROM ($used_calls)
    WHERE type = '1' AND talk IS NOT NULL
), allowed AS (
    SELECT *, 20 + minutes - sum(minutes) OVER (PARTITION BY pnum, month ORDER BY date, seq) AS allowance_left
    FROM billed
)
SELECT seq, pnum, month, minutes, least(minutes, greatest(allowance_left, 0))::BIGINT AS free_minutes,
       15 * (minutes - free_minutes) AS charge_cents
FROM allowed
