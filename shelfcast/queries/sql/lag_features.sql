SELECT * EXCLUDE (item_price, fabricator_id, item_category_id, delivery) FROM lagged_cells WHERE date_block_num <= 142
