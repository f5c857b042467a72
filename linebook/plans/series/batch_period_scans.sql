WITH periods AS (
    SELECT *,
           try_strptime(from_date, '%Y%m%d%H%M%S') AS since,
           try_strptime(to_date, '%Y%m%d%H%M%S') AS until
    FROM scan_requests
    WHERE regexp_full_match(from_date || '-' || to_date, '[0-9]{14}-[0-9]{14}')
), ranges AS MATERIALIZED (
    SELECT request_id, type AS wanted,
           pnum || '_' || (9223372036854775807 - epoch_ms(until - INTERVAL 8 HOUR)) AS start_key,
           pnum || '_' || (9223372036854775807 - epoch_ms(since - INTERVAL 8 HOUR)) AS stop_key
    FROM periods
    WHERE pnum <> '' AND least(from_date, to_date) >= '19700102000000'
      AND strftime(since, '%Y%m%d%H%M%S') = from_date AND strftime(until, '%Y%m%d%H%M%S') = to_date
), in_range AS MATERIALIZED (
    SELECT request_id, wanted, rowkey, dnum, date, length, type
    FROM ranges JOIN phone_rows ON rowkey >= start_key AND rowkey < stop_key
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rowkey) - 1 AS position,
       rowkey, dnum, date, length, type
FROM in_range
WHERE coalesce(dnum, date, length, type) IS NOT NULL AND coalesce(type = wanted, true)
