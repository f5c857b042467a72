-- One row per call of `bundles`, or a single row at position -1 for a bundle without calls.
SELECT * EXCLUDE (call), call.dnum, call.date, call.length, call.type
FROM (
    SELECT * EXCLUDE (calls), unnest(range(len(calls)))::INT AS position, unnest(calls) AS call FROM bundles
    UNION ALL
    SELECT * EXCLUDE (calls), -1, NULL FROM bundles WHERE coalesce(len(calls), 0) = 0
)
