SELECT coin, CAST(sum(len(elems)) AS BIGINT) AS elements,
  CAST(sum(len(list_filter(elems, lambda e: json_type(e, '$.Date') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(e, '$.Date'), '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
      AND try_strptime(substr(json_extract_string(e, '$.Date'), 1, 10), '%Y-%m-%d') IS NOT NULL))) AS BIGINT) AS dated,
  CAST(sum(len(elems)) - sum(len(list_filter(elems, lambda e: json_type(e, '$.Date') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(e, '$.Date'), '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
      AND try_strptime(substr(json_extract_string(e, '$.Date'), 1, 10), '%Y-%m-%d') IS NOT NULL))) AS BIGINT) AS undated
FROM {{ok_responses}} r
GROUP BY coin
