WITH versions (table_name, slug, unit_price, effective_from, effective_to, is_current) AS (
    SELECT 'stored_apartment_prices', * EXCLUDE (sqm_price_change) FROM stored_apartment_prices
    UNION ALL
    SELECT 'stored_plot_prices', * EXCLUDE (are_price_change) FROM stored_plot_prices
    UNION ALL
    SELECT 'predicted_prices', * FROM predicted_prices
)
SELECT table_name, (row_number() OVER newest)::INT AS position, * EXCLUDE (table_name)
FROM versions
WINDOW newest AS (
    PARTITION BY table_name
    ORDER BY effective_from DESC NULLS LAST, slug NULLS LAST, unit_price NULLS LAST,
        effective_to NULLS LAST, is_current NULLS LAST
)
QUALIFY position <= 100
