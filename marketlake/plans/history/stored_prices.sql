SELECT
    'apartments' AS kind, slug, sqm_price AS price, sqm_price_change AS price_change,
    effective_from, effective_to, is_current
FROM stored_apartment_prices
UNION ALL
SELECT 'plots', slug, are_price, are_price_change, effective_from, effective_to, is_current
FROM stored_plot_prices
