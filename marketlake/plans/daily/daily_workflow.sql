-- uses: apartments_dimension, apartments_daily_run, apartments_market_history
-- uses: plots_dimension, plots_daily_run, plots_market_history
WITH written (table_name, slug, is_current, written_at) AS (
    SELECT 'realty_dim', slug, true, updated_at FROM apartments_dimension
    UNION ALL
    SELECT 'realty_price_fact', slug, is_current, effective_from FROM apartments_daily_run
    UNION ALL
    SELECT 'market_summary', slug, is_current, effective_from FROM apartments_market_history
    UNION ALL
    SELECT 'plots_dim', slug, true, updated_at FROM plots_dimension
    UNION ALL
    SELECT 'plots_price_fact', slug, is_current, effective_from FROM plots_daily_run
    UNION ALL
    SELECT 'plots_market_summary', slug, is_current, effective_from FROM plots_market_history
), tables (table_name) AS (
    VALUES ('realty_dim'), ('realty_price_fact'), ('market_summary'),
        ('plots_dim'), ('plots_price_fact'), ('plots_market_summary')
)
SELECT
    table_name, count(slug) AS row_count, count(*) FILTER (is_current) AS current_rows,
    count(DISTINCT slug) AS slug_count, max(written_at) AS last_written
FROM tables
LEFT JOIN written USING (table_name)
GROUP BY table_name
