SELECT * FROM clean_order_items ANTI JOIN dim_products USING (product_id)
