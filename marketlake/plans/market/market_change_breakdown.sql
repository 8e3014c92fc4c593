-- uses: daily_apartments, apartment_runs
WITH kept AS (
    SELECT * FROM daily_apartments
    JOIN apartment_runs USING (snapshot_date)
    WHERE price_usd > 0 AND micro_district IS NOT NULL
), past AS (
    SELECT next_day AS snapshot_date, micro_district, slug, price_usd AS old_price
    FROM kept
    WHERE next_day IS NOT NULL
), today AS (
    SELECT snapshot_date, micro_district, slug, price_usd AS new_price FROM kept WHERE run > 1
)
SELECT
    snapshot_date, micro_district,
    count(*) FILTER (old_price IS NULL) AS entered,
    count(*) FILTER (new_price IS NULL) AS exited,
    coalesce(sum(old_price), 0) AS value_before,
    coalesce(sum(new_price) FILTER (old_price IS NULL), 0) AS entered_value,
    coalesce(sum(old_price) FILTER (new_price IS NULL), 0) AS exited_value,
    sum(greatest(new_price - old_price, 0)) AS raised_value,
    sum(greatest(old_price - new_price, 0)) AS cut_value,
    coalesce(sum(new_price), 0) AS value_now
FROM past
FULL JOIN today USING (snapshot_date, micro_district, slug)
GROUP BY ALL
