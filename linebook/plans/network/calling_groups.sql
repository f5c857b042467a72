WITH RECURSIVE dialled AS (
    SELECT pnum AS src, dnum AS dst FROM call_records
    WHERE type = '1' AND pnum <> '' AND dnum <> '' AND pnum <> dnum
), ties AS MATERIALIZED (
    SELECT src, dst FROM dialled INTERSECT SELECT dst, src FROM dialled
), labels (pnum, group_id) USING KEY (pnum) AS (
    SELECT DISTINCT src, src FROM ties
    UNION ALL
    SELECT ties.dst, min(changed.group_id)
    FROM labels AS changed
    JOIN ties ON ties.src = changed.pnum
    JOIN recurring.labels AS known ON known.pnum = ties.dst
    WHERE changed.group_id < known.group_id
    GROUP BY ties.dst
)
SELECT pnum, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM labels
