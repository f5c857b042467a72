SELECT pnum, seq, dnum, date, length, type
FROM ($used_calls)
QUALIFY row_number() OVER (PARTITION BY pnum ORDER BY date DESC, seq DESC) = 1
