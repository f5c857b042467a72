WITH standing AS (
    SELECT * FROM cell_log
    WHERE value IS NOT NULL AND put_at <= TIMESTAMP '2017-06-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY seq DESC) = 1
)
SELECT rowkey,
       max(value) FILTER (family = 'cf1' AND qualifier = 'name') AS name,
       max(value) FILTER (family = 'cf1' AND qualifier = 'age') AS age,
       max(value) FILTER (family = 'cf1' AND qualifier = 'height') AS height,
       count(*) FILTER (family <> 'cf1' OR qualifier NOT IN ('name', 'age', 'height')) AS other_cells,
       max(seq) AS last_seq
FROM standing
GROUP BY rowkey
