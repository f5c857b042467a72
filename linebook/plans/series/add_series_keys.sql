SELECT seq, call_key AS rowkey, day_key,
       CASE WHEN coalesce(pnum, '') = '' THEN 'no_number' WHEN started IS NULL THEN 'bad_date' END AS problem
FROM ($dated_records)
