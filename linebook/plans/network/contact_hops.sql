WITH RECURSIVE links AS MATERIALIZED ($contact_links), reached (pnum, hops, via) USING KEY (pnum) AS (
    SELECT DISTINCT pnum, 0, NULL::VARCHAR FROM call_records WHERE pnum = '18600000007'
    UNION ALL
    SELECT dst, hops + 1, min(src)
    FROM reached JOIN links ON src = pnum
    WHERE dst NOT IN (SELECT pnum FROM recurring.reached)
    GROUP BY dst, hops
)
SELECT pnum, hops, via
FROM reached
