SELECT grain, period, count(*) AS calls,
       count(*) FILTER (type = '1') AS outgoing, count(*) FILTER (type = '0') AS incoming,
       coalesce(sum(talk), 0)::BIGINT AS total_length, count(DISTINCT pnum) AS subscribers
FROM (
    SELECT *, unnest(['hour', 'day', 'month', 'total']) AS grain,
           unnest([date[:10], date[:8], date[:6], 'all']) AS period
    FROM ($used_calls)
)
GROUP BY ALL
