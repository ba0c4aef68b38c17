SELECT * FROM enrich_orders WHERE date_block_num <= 142
