-- uses: priced_apartments, apartment_runs
WITH kept AS (
    SELECT * FROM priced_apartments
    JOIN apartment_runs USING (snapshot_date)
    WHERE district IS NOT NULL
), links AS (
    SELECT
        today.district, today.snapshot_date,
        count(*) AS pairs, geomean(today.sqm_price / past.sqm_price) AS mean_ratio
    FROM kept AS today
    JOIN kept AS past USING (slug, district)
    WHERE past.run = today.run - 1
    GROUP BY ALL
), every_run AS (
    SELECT district, unnest((SELECT list(snapshot_date) FROM apartment_runs)) AS snapshot_date
    FROM (SELECT DISTINCT district FROM kept)
)
SELECT
    district, snapshot_date, coalesce(pairs, 0) AS matched, coalesce(mean_ratio, 1) AS link,
    100 * product(link) OVER (PARTITION BY district ORDER BY snapshot_date) AS price_index
FROM every_run
LEFT JOIN links USING (district, snapshot_date)
