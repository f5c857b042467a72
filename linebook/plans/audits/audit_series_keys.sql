WITH keyed AS (
    SELECT *, pnum || '_' || (9223372036854775807 - epoch_ms(started - INTERVAL 8 HOUR)) AS correct_rowkey
    FROM ($stored_calls)
)
SELECT rowkey,
       CASE WHEN pnum IS NULL THEN 'bad_key' WHEN started IS NULL THEN 'bad_date' ELSE 'time_mismatch' END
           AS problem,
       correct_rowkey,
       correct_rowkey IN (SELECT rowkey FROM phone_rows) AS occupied
FROM keyed
WHERE rowkey IS DISTINCT FROM correct_rowkey
