-- Feed responses with status 200 whose body is a JSON array, with the array's elements.
SELECT request_id, coin, json_extract(CAST(body AS JSON), '$[*]') AS elems
FROM feed_responses
WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
