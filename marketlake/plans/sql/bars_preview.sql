SELECT * FROM {{typed_bars}} t
ORDER BY company ASC NULLS LAST, "date" ASC NULLS LAST, "open" ASC NULLS LAST, high ASC NULLS LAST,
         low ASC NULLS LAST, "close" ASC NULLS LAST, adj_close ASC NULLS LAST, volume ASC NULLS LAST
LIMIT 20
