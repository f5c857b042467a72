SELECT rowkey, position, call.dnum, call.date, call.length, call.type
FROM (SELECT rowkey, unnest(range(len(calls)))::INT AS position, unnest(calls) AS call FROM day_bundles)
