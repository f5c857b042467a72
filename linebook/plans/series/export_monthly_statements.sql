SELECT pnum, date[:6] AS month, row_number() OVER (PARTITION BY pnum, date[:6] ORDER BY rowkey) AS line_no,
       concat_ws(chr(9), 'dnum :' || coalesce(dnum, 'null'), 'date :' || date,
                 'length :' || coalesce(length, 'null'), 'type :' || coalesce(type, 'null')) AS line
FROM ($stored_calls)
WHERE pnum IS NOT NULL AND started IS NOT NULL
