-- uses: daily_apartments
SELECT
    slug, snapshot_date,
    lag(snapshot_date) OVER by_day AS previous_date,
    lag(m2_price) OVER by_day AS old_price,
    m2_price AS new_price,
    (old_price - new_price) / old_price * 100 AS cut_pct
FROM daily_apartments
WHERE m2_price > 300 AND m2_price < 2500
WINDOW by_day AS (PARTITION BY slug ORDER BY snapshot_date)
QUALIFY 100 * new_price <= 95 * old_price
