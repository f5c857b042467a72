WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT if(type = '1', pnum, dnum) AS src, if(type = '1', dnum, pnum) AS dst
    FROM call_records
    WHERE type IN ('0', '1') AND pnum <> '' AND dnum <> '' AND pnum <> dnum
), numbers AS MATERIALIZED (
    SELECT number, sum(leaves) AS callees, sum(1 - leaves)::BIGINT AS callers, count(*) OVER () AS total
    FROM (SELECT unnest([src, dst]) AS number, unnest([1, 0]) AS leaves FROM links)
    GROUP BY number
), scores (iteration, number, score) AS (
    SELECT 0, number, 1 / total FROM numbers
    UNION ALL
    SELECT iteration + 1, number,
           0.15 / total + 0.85 * (coalesce(received, 0) + sum(if(callees = 0, score, 0)) OVER () / total)
    FROM scores
    JOIN numbers USING (number)
    LEFT JOIN (
        SELECT dst, sum(score / callees) AS received
        FROM scores JOIN numbers USING (number) JOIN links ON src = number
        GROUP BY dst
    ) ON dst = number
    WHERE iteration < 20
)
SELECT number, score, callers
FROM scores JOIN numbers USING (number)
WHERE iteration = 20
