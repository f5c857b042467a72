WITH RECURSIVE links AS ($contact_links), voters AS MATERIALIZED (
    SELECT src, dst FROM links UNION SELECT src, src FROM links
), labels (iteration, pnum, label) AS (
    SELECT DISTINCT 0, src, src FROM voters
    UNION ALL
    SELECT iteration + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT iteration, dst, label, count(*) AS votes
        FROM labels JOIN voters ON src = pnum
        WHERE iteration < 10
        GROUP BY ALL
    )
    GROUP BY iteration, dst
)
SELECT pnum, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM labels
WHERE iteration = 10
