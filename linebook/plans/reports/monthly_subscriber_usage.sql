SELECT pnum, date[:6] AS month, count(*) AS calls,
       count(*) FILTER (type = '1') AS outgoing, count(*) FILTER (type = '0') AS incoming,
       coalesce(sum(talk), 0)::BIGINT AS total_length,
       coalesce(sum(talk) FILTER (type = '1'), 0)::BIGINT AS outgoing_length,
       count(DISTINCT nullif(dnum, '')) AS contacts
FROM ($used_calls)
GROUP BY ALL
