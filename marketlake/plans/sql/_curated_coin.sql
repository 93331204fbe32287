-- The latest published bar per coin Name and day: latest message by broker time, partition, offset,
-- then the later element of that message.
SELECT "Name", CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) AS "Date", "Symbol", "Open", "High", "Low", "Close",
  "Volume", "Market Cap"
FROM {{coin_elements}} c
WHERE "Name" IS NOT NULL AND regexp_full_match("Date", '\d{4}-\d{2}-\d{2}') AND try_strptime("Date", '%Y-%m-%d') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "Name", CAST(try_strptime("Date", '%Y-%m-%d') AS DATE)
                           ORDER BY msg_ts DESC, topic_partition DESC, msg_offset DESC, pos DESC) = 1
