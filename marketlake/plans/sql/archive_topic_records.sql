SELECT topic, topic_partition, msg_offset, decode(msg_key) AS msg_key, msg_value, msg_ts,
  CAST(timezone('UTC', msg_ts) AS DATE) AS msg_date
FROM topic_messages
