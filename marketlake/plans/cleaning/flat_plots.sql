SELECT DISTINCT
    * EXCLUDE (prices, land_square),
    prices[2].are_price AS are_price,
    coalesce(prices[2].price.int, prices[2].price.long)::DOUBLE AS price_usd,
    coalesce(land_square.double, land_square.int) AS land_square,
    CASE
        WHEN list_count(document) < len(document) THEN NULL
        WHEN list_contains(document, 6) AND NOT list_contains(document, 7) THEN 'construction'
        WHEN list_contains(document, 7) AND NOT list_contains(document, 6) THEN 'sown'
    END AS purpose
FROM plot_listings
