-- NaN is tested as text: DuckDB takes isnan for false where Parquet statistics omit NaN.
SELECT
    product_id,
    coalesce(product_category_name, 'unknown') AS product_category_name,
    product_name_lenght AS product_name_length,
    product_description_lenght AS product_description_length,
    coalesce(
        if(COLUMNS('_(g|cm)$')::VARCHAR LIKE '%nan', NULL, COLUMNS('_(g|cm)$')),
        median(if(COLUMNS('_(g|cm)$')::VARCHAR LIKE '%nan', NULL, COLUMNS('_(g|cm)$'))) OVER ()
    ),
    raw_products.product_category_name IS NULL AS missing_listing_info
FROM raw_products
