SELECT * FROM {{current_bars}} c
