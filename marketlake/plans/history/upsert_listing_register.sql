-- uses: daily_apartments, daily_plots, listing_rows
WITH counting AS (
    SELECT 'apartments' AS kind, slug, snapshot_date, micro_district, price_usd
    FROM daily_apartments
    UNION ALL
    SELECT 'plots', slug, snapshot_date, micro_district, price_usd FROM daily_plots
)
SELECT
    kind, slug,
    min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*)::INT AS days_seen,
    arg_max(micro_district, snapshot_date) AS micro_district,
    arg_max(price_usd, snapshot_date) AS price_usd,
    bool_or(snapshot_date = latest) AS is_listed
FROM counting
JOIN (SELECT kind, max(snapshot_date) AS latest FROM listing_rows GROUP BY kind) USING (kind)
GROUP BY kind, slug
