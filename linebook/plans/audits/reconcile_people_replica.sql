WITH compared AS (
    SELECT rowkey,
           concat_ws(',', if(coalesce(ours.name, '') <> coalesce(theirs.name, ''), 'name', NULL),
                     if(coalesce(ours.age, '') <> coalesce(theirs.age, ''), 'age', NULL),
                     if(coalesce(ours.height, '') <> coalesce(theirs.height, ''), 'height', NULL)) AS differing
    FROM people AS ours JOIN people_replica AS theirs USING (rowkey)
)
SELECT rowkey, 'different' AS status, differing FROM compared WHERE differing <> ''
UNION ALL
SELECT rowkey, 'source_only', NULL FROM people ANTI JOIN people_replica USING (rowkey)
UNION ALL
SELECT rowkey, 'target_only', NULL FROM people_replica ANTI JOIN people USING (rowkey)
