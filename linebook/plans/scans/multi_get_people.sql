SELECT request_id, rowkey, name, age
FROM get_requests JOIN people USING (rowkey)
WHERE coalesce(name, age) IS NOT NULL
