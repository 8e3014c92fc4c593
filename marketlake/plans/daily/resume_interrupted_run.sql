-- uses: plots_daily_run, plots_market_history
WITH written AS (
    SELECT 'plots_price_fact' AS table_name, effective_from, effective_to FROM plots_daily_run
    UNION ALL
    SELECT 'plots_market_summary', effective_from, effective_to FROM plots_market_history
)
SELECT
    table_name, snapshot_date,
    count(*) FILTER (effective_from = run_at) AS opened,
    count(*) FILTER (effective_to = run_at) AS closed,
    count(*) FILTER (effective_from <= run_at AND coalesce(effective_to > run_at, true))
        AS open_after
FROM (SELECT *, unnest(['plots_price_fact', 'plots_market_summary']) AS table_name FROM plot_runs)
LEFT JOIN written USING (table_name)
GROUP BY table_name, snapshot_date
