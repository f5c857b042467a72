-- Both directions of every pair of subscribers that share a record.
SELECT DISTINCT unnest([pnum, dnum]) AS src, unnest([dnum, pnum]) AS dst
FROM call_records
WHERE pnum <> '' AND dnum <> '' AND pnum <> dnum AND dnum IN (SELECT pnum FROM call_records)
