WITH writes AS (
    SELECT DISTINCT rowkey, family, qualifier, seq, value FROM cell_log WHERE value IS NOT NULL
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY seq)
               - row_number() OVER (PARTITION BY rowkey, family, qualifier, value ORDER BY seq) AS island
    FROM writes
), runs AS (
    SELECT rowkey, family, qualifier, value, min(seq) AS from_seq, count(*) AS writes
    FROM islands
    GROUP BY rowkey, family, qualifier, value, island
)
SELECT rowkey, family, qualifier, row_number() OVER cell AS version, value, from_seq,
       lead(from_seq) OVER cell AS to_seq, writes
FROM runs
WINDOW cell AS (PARTITION BY rowkey, family, qualifier ORDER BY from_seq)
