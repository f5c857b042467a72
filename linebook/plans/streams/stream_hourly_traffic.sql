SELECT date[:10] AS hour, count(*) AS calls, count(*) FILTER (type = '1') AS outgoing,
       coalesce(sum(talk), 0)::BIGINT AS total_length,
       count(*) FILTER (logged_at > started + INTERVAL 1 HOUR) AS late_calls
FROM ($used_calls)
GROUP BY ALL
