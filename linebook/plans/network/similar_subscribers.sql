WITH contacts AS (
    SELECT pnum, dnum, count(*) OVER (PARTITION BY pnum) AS size
    FROM (SELECT DISTINCT pnum, dnum FROM call_records WHERE pnum <> '' AND dnum <> '')
    QUALIFY size >= 10
)
SELECT a.pnum AS pnum_a, b.pnum AS pnum_b, count(*) AS shared, shared / (a.size + b.size - shared) AS similarity
FROM contacts AS a JOIN contacts AS b ON a.dnum = b.dnum AND a.pnum < b.pnum
GROUP BY a.pnum, b.pnum, a.size, b.size
HAVING 5 * shared >= 2 * (a.size + b.size - shared)
