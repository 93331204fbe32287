SELECT * FROM {{typed_bars}} t WHERE company = 'ASGV'
