-- Topic messages with the value read as an array of JSON bar elements, the way the bar schema reads it:
-- a bare object is one element; invalid text, JSON null, scalars and arrays holding anything but
-- objects and nulls give no array (NULL).
SELECT topic, topic_partition, msg_offset, msg_ts, msg_key,
  CASE
    WHEN NOT json_valid(decode(msg_value)) THEN NULL
    WHEN json_type(CAST(decode(msg_value) AS JSON)) = 'OBJECT' THEN [CAST(decode(msg_value) AS JSON)]
    WHEN json_type(CAST(decode(msg_value) AS JSON)) = 'ARRAY'
         AND coalesce(list_bool_and(list_transform(json_extract(CAST(decode(msg_value) AS JSON), '$[*]'),
                                                   lambda e: json_type(e) IN ('OBJECT', 'NULL'))), true)
      THEN json_extract(CAST(decode(msg_value) AS JSON), '$[*]')
  END AS elems
FROM topic_messages
