SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS items
FROM api_responses
WHERE json_type(try_cast(body AS JSON)) = 'ARRAY'
