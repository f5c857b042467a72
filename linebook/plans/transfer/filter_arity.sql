SELECT value
FROM people_lines
WHERE regexp_full_match(value, '([^,]*,){3}[^,]+,*')
