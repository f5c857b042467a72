-- The phone rows with a call cell. pnum is null without a series key, and started without a valid date.
SELECT rowkey, dnum, date, length, type,
       CASE WHEN regexp_full_match(rowkey, '(?s).+_[0-9]{19}') THEN left(rowkey, -20) END AS pnum,
       CASE WHEN regexp_full_match(date, '[0-9]{14}') AND date >= '19700102000000'
                 AND strftime(try_strptime(date, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S') = date
            THEN try_strptime(date, '%Y%m%d%H%M%S') END AS started
FROM phone_rows
WHERE coalesce(dnum, date, length, type) IS NOT NULL
