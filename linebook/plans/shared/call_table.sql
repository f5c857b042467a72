-- One row per call key, each cell from the last call that supplied it.
SELECT call_key AS rowkey,
       arg_max(dnum, seq) FILTER (dnum IS NOT NULL) AS dnum,
       max(date) AS date,
       arg_max(length, seq) FILTER (length IS NOT NULL) AS length,
       arg_max(type, seq) FILTER (type IS NOT NULL) AS type
FROM ($used_calls)
GROUP BY call_key
