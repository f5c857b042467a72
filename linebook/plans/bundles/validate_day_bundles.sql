WITH calls AS (
    SELECT rowkey, unnest(range(len(calls)))::INT AS position, unnest(calls) AS call FROM day_bundles
), bad AS (
    SELECT rowkey, position,
           concat_ws(',', if(call.dnum IS NULL, 'dnum', NULL), if(call.date IS NULL, 'date', NULL),
                     if(call.length IS NULL, 'length', NULL), if(call.type IS NULL, 'type', NULL)) AS missing
    FROM calls
    WHERE missing <> ''
)
SELECT rowkey, count(position) = 0 AS valid, count(position) AS bad_calls,
       min(position) AS first_bad_position, arg_min(missing, position) AS missing_fields
FROM day_bundles LEFT JOIN bad USING (rowkey)
GROUP BY rowkey
