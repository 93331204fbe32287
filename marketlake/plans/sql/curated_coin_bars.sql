SELECT * FROM {{curated_coin}} c
