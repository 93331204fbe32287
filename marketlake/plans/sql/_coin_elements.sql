-- One row per non-null bar element of a coin-topic message, fields typed as the bar schema types them
-- (a quoted number in a numeric field is NULL), with the element's position in its message.
SELECT msg_ts, topic_partition, msg_offset, pos,
  json_extract_string(e, '$.Name') AS "Name",
  json_extract_string(e, '$.Symbol') AS "Symbol",
  json_extract_string(e, '$.Date') AS "Date",
  CASE WHEN json_type(e, '$.Open') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Open') AS DOUBLE) END AS "Open",
  CASE WHEN json_type(e, '$.High') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.High') AS DOUBLE) END AS "High",
  CASE WHEN json_type(e, '$.Low') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Low') AS DOUBLE) END AS "Low",
  CASE WHEN json_type(e, '$.Close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Close') AS DOUBLE) END AS "Close",
  CASE WHEN json_type(e, '$.Volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Volume') AS DOUBLE) END AS "Volume",
  CASE WHEN json_type(e, '$."Market Cap"') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$."Market Cap"') AS DOUBLE) END AS "Market Cap"
FROM (
  SELECT msg_ts, topic_partition, msg_offset, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos
  FROM {{message_bars}} m WHERE topic = 'coin') x
WHERE json_type(e) = 'OBJECT'
