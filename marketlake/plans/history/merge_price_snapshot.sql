-- uses: priced_apartments, apartment_runs
WITH listed AS (
    SELECT slug, sqm_price AS new_price
    FROM priced_apartments
    JOIN apartment_runs USING (snapshot_date)
    WHERE run = 1
), met AS (
    SELECT
        *,
        coalesce(sqm_price = new_price, false) AS is_same,
        (SELECT min(run_at) FROM apartment_runs) AS run_at
    FROM (SELECT * FROM stored_apartment_prices WHERE is_current)
    FULL JOIN listed USING (slug)
)
SELECT * FROM stored_apartment_prices WHERE NOT is_current
UNION ALL
SELECT slug, sqm_price, sqm_price_change, effective_from, if(is_same, effective_to, run_at), is_same
FROM met
WHERE is_current
UNION ALL
SELECT
    slug, new_price, coalesce((new_price - sqm_price) / nullif(sqm_price, 0) * 100, 0),
    run_at, NULL, true
FROM met
WHERE NOT is_same AND coalesce(sqm_price, new_price) IS NOT NULL
