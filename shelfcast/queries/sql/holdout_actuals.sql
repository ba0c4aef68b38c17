SELECT * FROM panel_cells WHERE date_block_num = 143
