WITH versions AS (
    SELECT 'asking' AS source, * EXCLUDE (sqm_price_change) FROM stored_apartment_prices
    UNION ALL
    SELECT 'predicted', * FROM predicted_prices
)
SELECT * FROM versions
WHERE slug = (
    SELECT slug FROM predicted_prices
    WHERE slug IS NOT NULL
    GROUP BY slug
    ORDER BY count(*) DESC, slug
    LIMIT 1
)
