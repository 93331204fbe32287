SELECT topic_partition, msg_offset,
  CASE WHEN json_type(elems[1]) = 'OBJECT'
        AND regexp_full_match(json_extract_string(elems[1], '$.Date'), '\d{4}-\d{2}-\d{2}')
       THEN CAST(try_strptime(json_extract_string(elems[1], '$.Date'), '%Y-%m-%d') AS DATE) END AS first_date
FROM {{message_bars}} m
WHERE topic = 'realtime'
