SELECT * FROM {{typed_bars}} t WHERE company IS NOT NULL
