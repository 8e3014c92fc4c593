WITH sightings AS (
    SELECT *, snapshot_date - lag(snapshot_date) OVER by_day AS gap
    FROM (SELECT DISTINCT slug, snapshot_date FROM plot_listings WHERE slug IS NOT NULL)
    WINDOW by_day AS (PARTITION BY slug ORDER BY snapshot_date)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY slug ORDER BY snapshot_date) AS spell
    FROM sightings
)
SELECT
    slug, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    count(*)::INT AS sightings,
    (SELECT max(snapshot_date) FROM plot_listings) - last_seen > 2 AS ended
FROM numbered
GROUP BY slug, spell
