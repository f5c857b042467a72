SELECT call_key AS rowkey, count(*) AS calls, min(seq) AS first_seq, max(seq) AS winning_seq,
       count(DISTINCT [dnum, length, type]) AS variants
FROM ($used_calls)
GROUP BY call_key
HAVING count(*) > 1
