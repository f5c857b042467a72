SELECT rowkey, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq, count(DISTINCT seq) AS versions
FROM cell_log
WHERE value IS NOT NULL
GROUP BY rowkey, family, qualifier
