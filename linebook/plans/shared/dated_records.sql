-- Every raw record with its start as a timestamp, null unless the date is valid, and the keys that follow from it.
SELECT *,
       CASE WHEN regexp_full_match(date, '[0-9]{14}') AND date >= '19700102000000'
                 AND strftime(try_strptime(date, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = date
            THEN try_strptime(date, '%Y%m%d%H%M%S') END AS started,
       nullif(pnum, '') || '_' || (9223372036854775807 - epoch_ms(started - INTERVAL 8 HOUR)) AS call_key,
       nullif(pnum, '') || '_' || (9223372036854775807 - epoch_ms(started::DATE - INTERVAL 8 HOUR)) AS day_key
FROM call_records
