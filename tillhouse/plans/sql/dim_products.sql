SELECT
    clean_products.*,
    coalesce(product_category_name_english, product_category_name) AS product_category_name_english
FROM clean_products
LEFT JOIN clean_category_translation USING (product_category_name)
