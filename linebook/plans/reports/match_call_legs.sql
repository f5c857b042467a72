WITH calls AS ($used_calls)
SELECT dialled.seq, dialled.pnum, dialled.dnum, received.seq AS incoming_seq,
       date_diff('second', dialled.started, received.started) AS drift_seconds
FROM calls AS dialled
LEFT JOIN (SELECT * FROM calls WHERE type = '0') AS received
       ON received.pnum = dialled.dnum AND received.dnum = dialled.pnum
      AND received.started BETWEEN dialled.started - INTERVAL 5 SECOND AND dialled.started + INTERVAL 5 SECOND
WHERE dialled.type = '1' AND dialled.dnum IN (SELECT pnum FROM calls)
QUALIFY row_number() OVER (PARTITION BY dialled.seq ORDER BY abs(drift_seconds), received.seq) = 1
