-- uses: daily_apartments, apartment_runs
WITH earlier AS (
    SELECT slug, next_day AS snapshot_date, price_usd, square
    FROM daily_apartments
    JOIN apartment_runs USING (snapshot_date)
    WHERE next_day IS NOT NULL
), later AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY slug) AS first_seen FROM daily_apartments
)
SELECT
    snapshot_date, slug,
    CASE
        WHEN later.slug IS NULL THEN 'delisted'
        WHEN earlier.slug IS NULL THEN if(first_seen = snapshot_date, 'new', 'returned')
        WHEN earlier.price_usd IS DISTINCT FROM later.price_usd THEN 'edited'
        WHEN earlier.square IS DISTINCT FROM later.square THEN 'edited'
    END AS change,
    earlier.price_usd AS old_price, later.price_usd AS new_price,
    earlier.square AS old_area, later.square AS new_area,
    coalesce((new_price - old_price) / nullif(old_price, 0) * 100, 0) AS price_change
FROM earlier
FULL JOIN later USING (snapshot_date, slug)
WHERE change IS NOT NULL AND snapshot_date > (SELECT min(snapshot_date) FROM apartment_runs)
