-- DuckDB has no NFKD, so the compatibility characters found in city names are mapped by hand.
SELECT
    spelling,
    strip_accents(translate(
        lower(regexp_replace(spelling, '^[\s\pZ\x85]+|[\s\pZ\x85]+$', '', 'g')),
        'ºª´' || chr(160),
        'oa  '
    )) AS normalized
FROM (
    SELECT geolocation_city AS spelling FROM raw_geolocation
    UNION
    SELECT seller_city FROM raw_sellers
)
