SELECT DISTINCT
    * EXCLUDE (prices, square),
    prices[2].m2_price AS m2_price,
    coalesce(prices[2].price.double, prices[2].price.int) AS price_usd,
    coalesce(square.double, square.int) AS square
FROM apartment_listings
