SELECT list_transform(elems, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {
    'Name': json_extract_string(e, '$.Name'),
    'Symbol': json_extract_string(e, '$.Symbol'),
    'Date': json_extract_string(e, '$.Date'),
    'Open': CASE WHEN json_type(e, '$.Open') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Open') AS DOUBLE) END,
    'High': CASE WHEN json_type(e, '$.High') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.High') AS DOUBLE) END,
    'Low': CASE WHEN json_type(e, '$.Low') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Low') AS DOUBLE) END,
    'Close': CASE WHEN json_type(e, '$.Close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Close') AS DOUBLE) END,
    'Volume': CASE WHEN json_type(e, '$.Volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$.Volume') AS DOUBLE) END,
    'Market Cap': CASE WHEN json_type(e, '$."Market Cap"') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract_string(e, '$."Market Cap"') AS DOUBLE) END
  } END) AS "jsonData"
FROM {{message_bars}} m
WHERE topic = 'realtime'
