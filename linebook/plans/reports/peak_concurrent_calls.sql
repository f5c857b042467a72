WITH steps AS (
    SELECT pnum, unnest([started, started + to_seconds(talk)]) AS moment, unnest([1, -1]) AS step
    FROM ($used_calls)
    WHERE talk > 0
), levels AS (
    SELECT pnum, moment, count(*) OVER (PARTITION BY pnum) // 2 AS calls,
           sum(step) OVER (PARTITION BY pnum ORDER BY moment)::BIGINT AS running
    FROM steps
)
SELECT pnum, calls, running AS peak_calls, strftime(moment, '%Y%m%d%H%M%S') AS peak_date
FROM levels
QUALIFY row_number() OVER (PARTITION BY pnum ORDER BY running DESC, moment) = 1
