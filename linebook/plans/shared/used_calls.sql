-- Each record with a number and a valid date once, with its length as a number where it is one.
SELECT DISTINCT *, CASE WHEN regexp_full_match(length, '[0-9]{1,9}') THEN length::BIGINT END AS talk
FROM ($dated_records)
WHERE call_key IS NOT NULL
