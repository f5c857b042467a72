WITH calls AS ($used_calls)
SELECT missed.seq, missed.pnum, missed.dnum, missed.date, back.seq AS callback_seq,
       date_diff('second', missed.started, back.started) AS wait_seconds
FROM calls AS missed
LEFT JOIN (SELECT * FROM calls WHERE type = '1') AS back
       ON back.pnum = missed.pnum AND back.dnum = missed.dnum
      AND back.started > missed.started AND back.started <= missed.started + INTERVAL 1 DAY
WHERE missed.type = '0' AND missed.length = '0' AND missed.dnum <> ''
QUALIFY row_number() OVER (PARTITION BY missed.seq ORDER BY back.started, back.seq) = 1
