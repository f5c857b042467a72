SELECT rowkey, coalesce(len(calls), 0) AS call_count,
       calls[3].dnum AS dnum, calls[3].date AS date, calls[3].length AS length, calls[3].type AS type
FROM day_bundles
