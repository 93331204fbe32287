SELECT * FROM {{typed_bars}} t
