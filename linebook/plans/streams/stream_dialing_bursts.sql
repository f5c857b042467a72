WITH windows AS (
    SELECT pnum, dnum, time_bucket(INTERVAL 5 MINUTE, started) - to_minutes(unnest([0, 5])) AS opened
    FROM ($used_calls)
    WHERE type = '1' AND dnum <> ''
)
SELECT pnum, strftime(opened, '%Y%m%d%H%M%S') AS window_start, count(*) AS calls, count(DISTINCT dnum) AS numbers
FROM windows
GROUP BY ALL
HAVING numbers >= 5
