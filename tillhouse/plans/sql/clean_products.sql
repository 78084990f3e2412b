SELECT * FROM completed_products WHERE COLUMNS('_(g|cm)$') > 0
